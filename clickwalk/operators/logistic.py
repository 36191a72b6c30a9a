"""Logistic regression on hashed features, and metrics for evaluating scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.operators import sequences as seq
from clickwalk.operators.sequences import OrderedGroups
from clickwalk.operators.skew import materialize_for_skew_check
from clickwalk.sinks.files import TemporaryFolder
from clickwalk.sinks.scratch import materialize, shared_folder


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Return a serialisable copy of the model without its training summary.

    A freshly fitted model references the Spark session through its training summary, and a session that has used an
    ``Observation`` cannot be serialised. Saving and reloading the model drops the summary using only the public API.
    """
    folder = TemporaryFolder(spark, shared_folder(spark))
    try:
        model.save(f"{folder.path}/model")
        return LogisticRegressionModel.load(f"{folder.path}/model")
    finally:
        folder.remove()


def with_logistic_score(
    df: DataFrame,
    is_training: Column,
    feature_cols: Sequence[str],
    label_col: str,
    num_features: int = 1 << 18,
    l2_penalty: float = 4.0,
) -> DataFrame:
    """Fit a logistic regression to the boolean ``label_col`` of the training rows and add a ``score`` to every row.

    Every value of a string or boolean feature, however rare, is hashed into one of ``num_features`` buckets, as is
    each numeric feature. Nulls are ignored. ``l2_penalty`` is the precision of a zero-mean prior on the weights, so
    its effect decreases as the data grows. Duplicate training rows are first aggregated into weighted rows, which
    greatly shrinks the training set when all features are categorical.
    """
    train_df = materialize(
        df.where(is_training)
        .groupBy(*feature_cols, F.col(label_col).cast("double").alias(label_col))
        .count()
    )
    class_counts = dict(train_df.groupBy(label_col).agg(F.sum("count")).collect())
    if len(class_counts) < 2:
        return df.withColumn(
            "score",
            F.lit((class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)),
        )

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=num_features
    )
    # Divide by the row count: MLlib applies the penalty to the mean loss, whereas the prior applies to the total loss.
    regression = LogisticRegression(
        labelCol=label_col,
        weightCol="count",
        regParam=l2_penalty / sum(class_counts.values()),
        standardization=False,
    )
    model = _strip_training_summary(
        df.sparkSession, regression.fit(hasher.transform(train_df))
    )
    predictions = model.transform(hasher.transform(df))
    # Floating-point sums vary with task completion order, so round the scores to make them reproducible.
    return predictions.select(
        *df.columns, F.round(vector_to_array(F.col("probability"))[1], 7).alias("score")
    )


def evaluate_scores(
    scored_df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Compute class counts, exact ROC AUC and mean squared error for each of ``score_cols``.

    AUC is computed from a cumulative count of negatives over the distinct scores, with ties weighted by 0.5.
    The error is null for a column with scores above 1, since those are not probabilities.
    """
    is_positive = F.col(label_col)
    score_counts = (
        scored_df.select(
            label_col, *(F.col(name).cast("double") for name in score_cols)
        )
        .unpivot([label_col], list(score_cols), "scorer", "level")
        .groupBy("scorer", "level")
        .agg(F.count_if(is_positive).alias("yes"), F.count_if(~is_positive).alias("no"))
    )
    ranked = OrderedGroups.of(
        materialize_for_skew_check(score_counts), ["scorer"], ["level"]
    ).annotate(no_so_far=seq.running_sum("no"))
    positives = F.col("yes")
    negatives = F.col("no")
    score = F.col("level")
    mse = F.sum(positives * (1 - score) ** 2 + negatives * score**2) / F.sum(
        positives + negatives
    )
    concordant_pairs = F.sum(positives * (F.col("no_so_far") - negatives / 2))
    return (
        ranked.rows()
        .groupBy("scorer")
        .agg(
            F.sum("yes").alias("positives"),
            F.sum("no").alias("negatives"),
            F.try_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
            F.when(F.max("level") <= 1, mse).alias("mean_squared_error"),
        )
    )
