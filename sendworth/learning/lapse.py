"""Predict churn: which senders will make no transfer in the next quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.learning.outlook import LinearModel, scoring_rows
from sendworth.operators.bands import magnitude_band, with_running_totals
from sendworth.operators.joins import with_summary


def fit_churn_model(quarters: DataFrame) -> LinearModel:
    """Fit a logistic regression for whether a sender makes no transfer in a quarter."""
    return LinearModel.fit(quarters, F.col("next_active_days") == 0, "binomial")


def predict_lapse(quarters: DataFrame, model: LinearModel) -> DataFrame:
    """Return the senders as of the cutoff with their predicted `lapse_probability`."""
    return scoring_rows(quarters).withColumn(
        "lapse_probability", 1 / (1 + F.exp(-model.predictor()))
    )


def evaluate_churn_model(predictions: DataFrame) -> DataFrame:
    """Return one row comparing ROC AUC with a recency-only baseline and Brier score with a constant baseline."""
    labelled = predictions.select(
        (F.col("next_active_days") == 0).cast("int").alias("lapsed"),
        F.round("lapse_probability", 6).alias("model"),
        F.col("days_silent").cast("double").alias("silence"),
    )
    score_counts = (
        labelled.unpivot("lapsed", ["model", "silence"], "predictor", "score")
        .groupBy("predictor", "score")
        .agg(
            F.sum("lapsed").alias("lapsed"), F.sum(1 - F.col("lapsed")).alias("stayed")
        )
    )
    score = F.col("score")
    ranked = with_running_totals(
        score_counts,
        ["lapsed", "stayed"],
        order=score,
        band=magnitude_band(score),
        by=["predictor"],
    )
    negative_share_below = F.try_divide(
        F.col("stayed_before") + F.col("stayed") / 2, "stayed_total"
    )
    auc_term = F.try_divide("lapsed", "lapsed_total") * negative_share_below
    auc_aggregates = (
        F.sum(F.when(F.col("predictor") == name, auc_term)).alias(f"{name}_auc")
        for name in ("model", "silence")
    )
    brier_scores = labelled.agg(
        F.avg(F.pow(F.col("model") - F.col("lapsed"), 2)).alias("model_squared_error"),
        F.var_pop("lapsed").alias("constant_squared_error"),
    )
    return with_summary(ranked.agg(*auc_aggregates), brier_scores)
