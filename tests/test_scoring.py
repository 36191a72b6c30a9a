"""Tests for the propensity models: holdout accuracy and absence of label leakage."""

from dataclasses import replace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from clickwalk.jobs import inputs
from clickwalk.operators.logistic import evaluate_scores, with_logistic_score
from clickwalk.operators.pageviews import build_site_steps, get_sessions_with_views
from clickwalk.plans.scoring import queries
from clickwalk.reports import scoring
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.tables import Tables
from tests.builders import SITE, rows, table, visit


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Tables.in_folder(spark, sample_dir)


@pytest.fixture(scope="module", autouse=True)
def session_that_has_observed(spark):
    """Run an Observation first, after which the SparkSession can no longer be serialized to tasks inside a model."""
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}


def test_every_model_beats_its_baseline_on_holdout_weeks(spark, large_sample_dir):
    metrics = {
        (row.model, row.scorer): row
        for row in queries.model_quality(spark, large_sample_dir).collect()
    }
    for model in ("form reach", "visitor booking", "enterprise routing"):
        assert (
            min(metrics[model, "score"].positives, metrics[model, "score"].negatives)
            >= 100
        )
        assert metrics[model, "score"].auc > metrics[model, "baseline"].auc > 0.5
    errors = [
        metrics["form reach", scorer].mean_squared_error
        for scorer in ("score", "baseline")
    ]
    assert errors[0] <= 1.05 * errors[1]


def test_auc_matches_pairwise_concordance(spark):
    records = [(index % 3 == 0, (index * 7 % 11) / 10) for index in range(60)]
    concordance = [
        (pos > neg) + (pos == neg) / 2
        for label_a, pos in records
        if label_a
        for label_b, neg in records
        if not label_b
    ]
    metrics = evaluate_scores(
        create_local_df(spark, records, "label boolean, score double"),
        "label",
        ["score"],
    ).first()
    assert metrics.auc == pytest.approx(sum(concordance) / len(concordance))
    assert metrics.mean_squared_error == pytest.approx(
        sum((score - label) ** 2 for label, score in records) / 60
    )


def test_fit_recovers_positive_rates_of_few_large_feature_groups(spark):
    is_warm = F.col("id") < 20_000
    label = F.col("id") % F.when(is_warm, 2).otherwise(50) == 0
    train_df = spark.range(200_000).select(is_warm.alias("warm"), label.alias("label"))
    scores_df = (
        with_logistic_score(train_df, F.lit(True), ["warm"], "label")
        .select("warm", "score")
        .distinct()
    )
    assert dict(rows(scores_df)) == pytest.approx({True: 0.5, False: 0.02}, abs=0.002)


def test_rarest_category_of_high_cardinality_feature_affects_score(spark):
    common_rows = [
        (f"source {source_id}", index == 0)
        for source_id in range(499)
        for index in range(20)
    ]
    train_df = create_local_df(
        spark, [*common_rows, *[("rare", True)] * 15], "source string, label boolean"
    )
    scores = dict(
        rows(
            with_logistic_score(train_df, F.lit(True), ["source"], "label"),
            "source",
            "score",
        )
    )
    assert scores.pop("rare") > 0.3 and scores["source 0"] == pytest.approx(
        0.05, abs=0.005
    )


def test_form_baseline_groups_by_funnel_node(spark):
    # '/x' has the most steps, so it takes the only named node even though no session starts there. '/a' and '/b' share a node.
    train_sessions = [
        ["/a", "/x", "/gate"],
        ["/a", "/x", "/gate"],
        ["/b", "/x"],
        ["/a", "/x"],
        ["/", "/x"],
    ]
    holdout_sessions = [["/a", "/gate"], ["/b"], ["/blog"]]
    events = [
        view
        for index, paths in enumerate(train_sessions + holdout_sessions)
        for view in visit(
            *paths, session_id=index, days=0 if index < len(train_sessions) else 21
        )
    ]
    events = table(spark, "web_events", events)
    site = replace(SITE, funnel_pages=1)
    metrics_df = scoring.form_reach(
        get_sessions_with_views(events, site), build_site_steps(events, site), site
    ).quality
    # The shared node's rate is 2/4, and '/blog' falls back to the overall rate of 2/5.
    expected_mse = (0.5**2 + 0.5**2 + 0.4**2) / 3
    assert rows(metrics_df)[0] == ("baseline", 1, 2, 0.75, pytest.approx(expected_mse))


def test_form_scores_ignore_holdout_labels_and_row_order(sample):
    sessions_df = get_sessions_with_views(sample.web_events, SITE)
    is_holdout = (
        F.col("start_date")
        > sessions_df.agg(F.date_sub(F.max("start_date"), 21)).scalar()
    )
    flipped_df = sessions_df.withColumn(
        "reached", F.col("reached") != is_holdout
    ).repartition(5)
    steps_df = build_site_steps(sample.web_events, SITE)
    scores = [
        rows(scoring.form_reach(df, steps_df, SITE).scores.drop("reached"))
        for df in (sessions_df, flipped_df)
    ]
    assert scores[0] == scores[1] != []


def test_routing_scores_ignore_test_labels(sample):
    fitted = scoring.score_enterprise_routing(sample.leads)
    team = F.when(F.col("subset") == "test", "growth").otherwise(F.col("routing_team"))
    relabelled_df = sample.leads.join(fitted.scores, "lead_id").withColumn(
        "routing_team", team
    )
    refitted = scoring.score_enterprise_routing(
        relabelled_df.select(*sample.leads.columns)
    )
    assert rows(refitted.scores, "lead_id", "score") == rows(
        fitted.scores, "lead_id", "score"
    )
    assert fitted.scores.count() == sample.leads.count()


def test_booking_feature_counts_product_views_up_to_submission(awkward):
    views_df, outcomes_df = inputs.load_lead_activity(awkward, SITE)
    submission_times = dict(
        rows(outcomes_df.where("submitted_at IS NOT NULL"), "email", "submitted_at")
    )
    product_views = rows(views_df.where("prop != 'www'"), "email", "ts")
    expected = [
        (
            email,
            sum(
                viewer_email == email and ts <= submitted_at
                for viewer_email, ts in product_views
            ),
        )
        for email, submitted_at in submission_times.items()
        if (max(submission_times.values()) - submitted_at).days < 21
    ]
    assert (
        rows(
            scoring.score_visitor_booking(views_df, outcomes_df).scores,
            "email",
            "product_views",
        )
        == expected
    )


def test_visitors_without_product_views_get_the_same_score(spark, sample_dir):
    scores_df = queries.visitor_booking_model(spark, sample_dir)
    assert scores_df.where("product_views = 0").select("score").distinct().count() == 1


def test_scores_default_to_one_half_without_training_labels(sample):
    unlabelled_df = sample.leads.withColumn("routing_team", F.lit(""))
    scores_df = scoring.score_enterprise_routing(unlabelled_df).scores
    assert rows(scores_df.select("subset", "score").distinct()) == [("unlabelled", 0.5)]
