"""RFM segment reports and alternative scoring methods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendworth.functions.money import to_pennies, percent, to_pounds, int_div
from sendworth.functions.times import month_start
from sendworth.models.customers import activity_measures
from sendworth.models.rfm import (
    QUINTILES,
    SCORES,
    rfm_segment,
    top_decile_spec,
    with_rfm_scores,
)
from sendworth.operators.distribution import value_distribution
from sendworth.operators.joins import lookup_join, with_summary
from sendworth.operators.ranking import with_ntiles, with_position
from sendworth.sources.scratch import materialize

_MIN_DAY_NUMBER = -(2**31)


def segment_summary(customers: DataFrame) -> DataFrame:
    """Summarize customer count and volume for each segment of the customer mart."""
    segments = customers.groupBy("rfm_segment").agg(
        F.count("*").alias("n_customers"),
        F.count_if("is_high_value_top_decile").alias("n_high_value"),
        F.sum(to_pennies("monetary_gbp")).alias("volume"),
    )
    global_window = Window.partitionBy()
    return segments.select(
        "rfm_segment",
        "n_customers",
        "n_high_value",
        to_pounds("volume").alias("total_volume_gbp"),
        percent("n_customers", F.sum("n_customers").over(global_window)).alias(
            "customer_share_pct"
        ),
        percent("volume", F.sum("volume").over(global_window)).alias(
            "volume_share_pct"
        ),
    )


def high_value_senders(customers: DataFrame) -> DataFrame:
    """Rank the top decile of the customer mart by volume, flagging customers with only one transfer."""
    ranked = with_position(
        customers.filter("is_high_value_top_decile"),
        [F.desc("monetary_gbp"), F.asc("customer_id")],
    )
    return ranked.select(
        "customer_id",
        F.col("position").alias("volume_rank"),
        "monetary_gbp",
        "frequency",
        "recency_days",
        "top_currency",
        "rfm_segment",
        (F.col("frequency") == 1).alias("is_single_transfer_outlier"),
    )


def single_transfer_outliers(staged: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the transfers of one-time senders in the top decile, to review first for data entry errors.

    `n_rows` above 1 means the transfer was ingested more than once, which inflates the sender's volume.
    """
    ranked = with_ntiles(
        activity, {"decile": top_decile_spec(to_pennies("monetary_gbp"))}, "customer_id"
    )
    outliers = ranked.filter((F.col("decile") == 1) & (F.col("frequency") == 1)).select(
        "customer_id", "monetary_gbp"
    )
    return (
        lookup_join(staged, outliers, ["customer_id"], "inner")
        .groupBy("customer_id", "transfer_id", "monetary_gbp")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("transfer_date").alias("transfer_date"),
            F.min("corridor").alias("corridor"),
        )
    )


def find_split_ties(customers: DataFrame) -> DataFrame:
    """Find ties that positional quintiles split across scores, returning one row per measure, tied value and score.

    `tied_value` is in days for recency, transfers for frequency and GBP for monetary value.
    """
    measure_to_score = dict(zip(("recency_days", "frequency", "monetary_gbp"), SCORES))
    score_structs = (
        F.struct(
            F.lit(name).alias("measure"),
            F.col(name).cast("double").alias("tied_value"),
            F.col(score).alias("score"),
        )
        for name, score in measure_to_score.items()
    )
    tie_size = F.sum("n_customers").over(Window.partitionBy("measure", "tied_value"))
    return (
        customers.select(F.inline(F.array(*score_structs)))
        .groupBy("measure", "tied_value", "score")
        .agg(F.count("*").alias("n_customers"))
        .withColumn("tie_size", tie_size)
        .filter(F.col("n_customers") < F.col("tie_size"))
    )


def segment_cube(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a demand cube by segment, currency and month, with exact distinct sender counts at every level.

    `rolled_up` is the grouping ID bitmask: 4 for segment, 2 for currency and 1 for month. Transfers are
    pre-aggregated to one row per sender, currency and month, and each sender's first row overall, per currency
    and per month is flagged. The flag counts are additive, so the subtotals need no distinct aggregation.
    """
    sender_totals = staged.groupBy(
        "customer_id",
        "dest_currency",
        month_start("transfer_date").alias("month_start"),
    ).agg(F.count("*").alias("n"), F.sum(to_pennies("send_amount_gbp")).alias("volume"))

    def is_first_row_per(dimension: str) -> Column:
        sender_window = Window.partitionBy("customer_id").orderBy(dimension)
        return F.row_number().over(sender_window) == F.rank().over(sender_window)

    flags = {
        "overall": F.row_number().over(
            Window.partitionBy("customer_id").orderBy("dest_currency")
        )
        == 1,
        "in_currency": is_first_row_per("dest_currency"),
        "in_month": is_first_row_per("month_start"),
        "in_both": F.lit(True),
    }
    dimensions = ["rfm_segment", "dest_currency", "month_start"]
    by_currency = F.grouping("dest_currency") == 0
    by_month = F.grouping("month_start") == 0
    n_senders = (
        F.when(by_currency & by_month, F.sum("in_both"))
        .when(by_currency, F.sum("in_currency"))
        .when(by_month, F.sum("in_month"))
        .otherwise(F.sum("overall"))
    )
    return (
        sender_totals.withColumns(flags)
        .join(customers.select("customer_id", "rfm_segment"), "customer_id")
        .groupBy(*dimensions)
        .agg(
            F.sum("n").alias("n"),
            F.sum("volume").alias("volume"),
            *(F.count_if(name).alias(name) for name in flags),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.sum("n").alias("n_transfers"),
            n_senders.alias("n_senders"),
            to_pounds(F.sum("volume")).alias("total_volume_gbp"),
        )
        .select(
            "rolled_up", *dimensions, "n_transfers", "n_senders", "total_volume_gbp"
        )
    )


def scores_by_home_country(staged: DataFrame) -> DataFrame:
    """Compute RFM scores and segments per home country, defined as a customer's earliest non-null source country.

    `staged` must include `transfer_ts`.
    """
    sort_key = F.struct(
        F.col("transfer_ts").isNull(), "transfer_ts", "transfer_id", "source_country"
    )
    home_country = F.min(F.when(F.col("source_country").isNotNull(), sort_key))[
        "source_country"
    ]
    activity = materialize(
        staged.groupBy("customer_id").agg(
            *activity_measures(), home_country.alias("home_country")
        )
    )
    return with_rfm_scores(activity, by=["home_country"]).select(
        "customer_id",
        "home_country",
        *SCORES,
        "is_high_value_top_decile",
        "rfm_segment",
    )


def rfm_measures() -> dict[str, Column]:
    """Map each RFM score to its customer activity measure, as an integer where higher is better."""
    return {
        "r_score": F.coalesce(
            F.unix_date("last_transfer_date"), F.lit(_MIN_DAY_NUMBER)
        ).cast("bigint"),
        "f_score": F.col("frequency"),
        "m_score": to_pennies("monetary_gbp"),
    }


def score_by_thresholds(activity: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add RFM scores and the segment. `thresholds` is one row with each score's lower bounds for levels 2 to 5."""
    scores = {
        score: sum(
            F.when(measure >= F.get(score, i), 1).otherwise(0)
            for i in range(QUINTILES - 1)
        )
        + 1
        for score, measure in rfm_measures().items()
    }
    return (
        with_summary(activity, thresholds)
        .withColumns({score: level.cast("bigint") for score, level in scores.items()})
        .withColumn("rfm_segment", rfm_segment())
    )


def tie_safe_scores(activity: DataFrame) -> DataFrame:
    """Score materialized activity by the share of customers with a strictly lower value, so ties get the same score."""
    measures = activity.select(
        *(value.alias(score) for score, value in rfm_measures().items())
    )
    distribution = value_distribution(
        measures.unpivot([], list(SCORES), "score", "value"), "value", by=["score"]
    )
    quintile = int_div(F.col("n_before") * QUINTILES, "n_total") + 1

    def get_threshold(score: str, level: int) -> Column:
        return F.min(
            F.when((F.col("score") == score) & (quintile >= level), F.col("value"))
        )

    thresholds = distribution.agg(
        *(
            F.array(
                *(get_threshold(score, level) for level in range(2, QUINTILES + 1))
            ).alias(score)
            for score in SCORES
        )
    )
    return score_by_thresholds(activity, thresholds).select(
        "customer_id", *SCORES, "rfm_segment"
    )
