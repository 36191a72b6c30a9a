"""Three propensity models, each trained on earlier weeks and compared with a simple baseline on a recent holdout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.dates import in_last_days, minutes
from clickwalk.functions.leads import is_crm_icp, routed_to_enterprise, size_band
from clickwalk.functions.pages import APP, DOCS, SITE
from clickwalk.functions.text import first_match, null_to_empty
from clickwalk.operators.funnel import BOOKED
from clickwalk.operators.logistic import evaluate_scores, with_logistic_score
from clickwalk.operators.pageviews import SESSION_KEY
from clickwalk.operators.ranking import collect_top_values
from clickwalk.operators.skew import skew_safe_join
from clickwalk.reports.traffic import choose_funnel_nodes
from clickwalk.settings import SiteSettings
from clickwalk.sinks.scratch import materialize

HOLDOUT_DAYS = 21

# Feature hashing dimension, large enough for models that the settings limit to a few dozen features.
_SMALL_FEATURE_DIM = 1 << 14


@dataclass(frozen=True)
class ScoringResult:
    """A model's ``scores`` and the holdout ``quality`` metrics for 'score' and 'baseline'."""

    scores: DataFrame
    quality: DataFrame


def _in_holdout_period(df: DataFrame) -> Column:
    """Return whether ``submitted_at`` is less than ``HOLDOUT_DAYS`` before the latest submission in ``df``."""
    return (
        F.col("submitted_at")
        > df.agg(F.max("submitted_at") - minutes(HOLDOUT_DAYS * 24 * 60)).scalar()
    )


def form_reach(
    sessions: DataFrame, steps: DataFrame, site: SiteSettings
) -> ScoringResult:
    """Score each holdout session's probability of ending on the form, using only its channel and landing page.

    The most common landing pages in the training set each get their own category. The baseline is the training
    form reach rate of the landing page's funnel node, where the pages with the most ``steps`` get their own nodes.
    """
    sessions = materialize(
        sessions.select(*SESSION_KEY, "origin", "start_date", "entry_path", "reached")
    )
    is_holdout = in_last_days(
        "start_date", HOLDOUT_DAYS, sessions.agg(F.max("start_date")).scalar()
    )
    to_entry_node = choose_funnel_nodes(
        sessions.where(~is_holdout).withColumnRenamed("entry_path", "path"), site
    )
    to_funnel_node = choose_funnel_nodes(steps, site)
    entry_path = F.col("entry_path")
    features = sessions.withColumns(
        {"entrance": to_entry_node(entry_path), "node": to_funnel_node(entry_path)}
    )
    scored = with_logistic_score(
        features, ~is_holdout, ["entrance", "origin"], "reached", _SMALL_FEATURE_DIM
    ).where(is_holdout)

    training = features.where(~is_holdout)
    rate = F.avg(F.col("reached").cast("int"))
    node_rates = F.broadcast(training.groupBy("node").agg(rate.alias("node_rate")))
    with_baseline = scored.join(node_rates, "node", "left").withColumn(
        "baseline", F.coalesce("node_rate", training.agg(rate).scalar())
    )
    quality = evaluate_scores(with_baseline, "reached", ["score", "baseline"])
    return ScoringResult(scored.select(*SESSION_KEY, "reached", "score"), quality)


def score_visitor_booking(
    views: DataFrame, outcomes: DataFrame, num_top_pages: int = 12
) -> ScoringResult:
    """Score each holdout lead's probability of booking, based on app and docs usage before submission.

    View counts for the ``num_top_pages`` most used pages are separate features, since viewing logs signals
    a different intent than checking invoices. The baseline is the total view count.
    """
    submitted = materialize(outcomes.where(F.col("submitted_at").isNotNull()))
    visitors = submitted.select(
        "email",
        "submitted_at",
        (F.col("outcome") == BOOKED).alias("booked"),
        _in_holdout_period(submitted).alias("held_out"),
    )
    view_counts = materialize(
        skew_safe_join(views.where(F.col("prop") != SITE), visitors, ["email"], "inner")
        .where(F.col("ts") <= F.col("submitted_at"))
        .groupBy("email", "held_out", "prop", "page")
        .count()
    )
    page = F.col("page")
    top_pages = collect_top_values(
        view_counts.where(~F.col("held_out")), "page", num_top_pages
    )
    feature_conditions = {
        f"page_{index}": page == name for index, name in enumerate(top_pages)
    }
    feature_conditions |= {
        f"other_{prop}": ~page.isin(top_pages) & (F.col("prop") == prop)
        for prop in (APP, DOCS)
    }
    usage = view_counts.groupBy("email").agg(
        F.sum("count").alias("product_views"),
        F.log1p(F.sum("count")).alias("all_pages"),
        *(
            F.log1p(F.sum(F.when(condition, F.col("count")))).alias(feature)
            for feature, condition in feature_conditions.items()
        ),
    )
    features = visitors.join(usage, "email", "left").fillna(0)
    scored = with_logistic_score(
        features,
        ~F.col("held_out"),
        ["all_pages", *feature_conditions],
        "booked",
        _SMALL_FEATURE_DIM,
    )
    scores = scored.where(F.col("held_out")).select(
        "email", "product_views", "booked", "score"
    )
    with_baseline = scores.withColumnRenamed("product_views", "baseline")
    return ScoringResult(
        scores, evaluate_scores(with_baseline, "booked", ["score", "baseline"])
    )


def score_enterprise_routing(leads: DataFrame) -> ScoringResult:
    """Score every lead's chance of matching the enterprise routing rule, which is recorded for only some.

    The baseline is the CRM's verdict, which is what reports fall back on today.
    """
    is_enterprise = routed_to_enterprise()
    split_rules = [
        (is_enterprise.isNull(), "unlabelled"),
        (_in_holdout_period(leads.where(is_enterprise.isNotNull())), "test"),
    ]
    categorical_cols = (
        "company_match",
        "crm_tier",
        "industry",
        "heard_about",
        "utm_source",
        "locale",
    )
    features = leads.select(
        "lead_id",
        first_match(split_rules, "train").alias("subset"),
        is_enterprise.alias("enterprise"),
        size_band("size_text").alias("size"),
        *(
            null_to_empty(F.col(name).cast("string")).alias(name)
            for name in categorical_cols
        ),
        is_crm_icp().alias("baseline"),
    )
    scored = with_logistic_score(
        features, F.col("subset") == "train", ["size", *categorical_cols], "enterprise"
    )
    quality = evaluate_scores(
        scored.where(F.col("subset") == "test"), "enterprise", ["score", "baseline"]
    )
    return ScoringResult(
        scored.select("lead_id", "subset", "enterprise", "score"), quality
    )
