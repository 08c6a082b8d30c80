"""Training data, features and the linear model shared by the churn and future value models.

Both models train on all quarters before the cutoff. Features are computed as of the start of each quarter,
and labels come from the sender's activity during it. To prevent leakage, data from the cutoff onward is never
used in features or training labels, only for evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendworth.functions.money import to_pennies
from sendworth.functions.times import days_between
from sendworth.sources.scratch import materialize
from sendworth.sources.tables import create_local_dataframe

# Pseudo-count of inactive days used to smooth a sender's activity rate.
PRIOR_TENURE_DAYS = 30
L2_PENALTY = 1e-4
# Fitted coefficients vary slightly with partitioning; rounding keeps reruns deterministic.
COEFFICIENT_DECIMALS = 6
INTERCEPT = "intercept"

HISTORY_COLUMNS = (
    "quarters_back",
    "days_silent",
    "tenure",
    "active_days",
    "active_last_quarter",
    "active_last_half_year",
)


def build_sender_quarters(staged: DataFrame, cutoff: date) -> DataFrame:
    """Build one row per sender and quarter with their history before the quarter and their activity during it.

    `quarters_back` is 0 for the quarter starting at `cutoff` and increases for earlier ones. Each sender is first
    aggregated to one row per day, then to one per quarter after their first, including inactive quarters.
    """
    day = F.col("transfer_date")
    quarters_back = F.col("quarters_back")
    approx_quarter = F.ceil(
        ((cutoff.year - F.year(day)) * 12 + cutoff.month - F.month(day)) / 3
    ).cast("int")
    quarter = approx_quarter + (
        day < F.add_months(F.lit(cutoff), -3 * approx_quarter)
    ).cast("int")
    aggregates = {
        "active": F.count("*"),
        "volume": F.sum("volume"),
        "first_day": F.min(day),
        "last_day": F.max(day),
    }
    active_quarters = (
        staged.filter(day < F.add_months(F.lit(cutoff), 3))
        .groupBy("customer_id", day)
        .agg(F.sum(to_pennies("send_amount_gbp")).alias("volume"))
        .repartition("customer_id")
        .groupBy("customer_id", quarter.alias("quarter"))
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    sender_window = Window.partitionBy("customer_id")
    quarters = (
        active_quarters.withColumn(
            "until",
            F.lead("quarter", 1, -1).over(sender_window.orderBy(F.desc("quarter"))) + 1,
        )
        .withColumn("quarters_back", F.explode(F.sequence("until", "quarter")))
        .withColumns(
            {
                name: F.when(quarters_back == F.col("quarter"), F.col(name))
                for name in aggregates
            }
        )
        .fillna(0, ["active", "volume"])
    )

    def over_prior_quarters(
        aggregate: Column, frame_start: int = Window.unboundedPreceding
    ) -> Column:
        return aggregate.over(
            sender_window.orderBy(quarters_back.desc()).rowsBetween(frame_start, -1)
        )

    quarter_start = F.add_months(F.lit(cutoff), -3 * quarters_back)
    return quarters.select(
        "customer_id",
        quarters_back,
        days_between(over_prior_quarters(F.max("last_day")), quarter_start).alias(
            "days_silent"
        ),
        days_between(over_prior_quarters(F.min("first_day")), quarter_start).alias(
            "tenure"
        ),
        over_prior_quarters(F.sum("active")).alias("active_days"),
        over_prior_quarters(F.sum("active"), -1).alias("active_last_quarter"),
        over_prior_quarters(F.sum("active"), -2).alias("active_last_half_year"),
        over_prior_quarters(F.sum("volume")).alias("past_volume"),
        F.col("active").alias("next_active_days"),
        F.col("volume").alias("next_volume"),
    ).filter(F.col("active_days") > 0)


def training_rows(quarters: DataFrame) -> DataFrame:
    """Return the quarters whose labels were known at the cutoff."""
    return quarters.filter(F.col("quarters_back") > 0)


def scoring_rows(quarters: DataFrame) -> DataFrame:
    """Return each sender's row for the quarter starting at the cutoff."""
    return quarters.filter(F.col("quarters_back") == 0)


def features() -> dict[str, Column]:
    """Return the named feature expressions over the output of `build_sender_quarters`."""
    activity_rate = F.col("active_days") / (F.col("tenure") + PRIOR_TENURE_DAYS)
    return {
        "log_days_silent": F.log1p("days_silent"),
        "log_tenure": F.log1p("tenure"),
        "log_active_days": F.log("active_days"),
        "sent_on_one_day_only": (F.col("active_days") == 1).cast("double"),
        "log_active_last_quarter": F.log1p("active_last_quarter"),
        "log_active_last_half_year": F.log1p("active_last_half_year"),
        "log_sends_missed": F.log1p(F.col("days_silent") * activity_rate),
        "silent_share_of_tenure": F.col("days_silent") / F.col("tenure"),
        "same_season": (F.col("quarters_back") % 4 == 0).cast("double"),
    }


@dataclass(frozen=True)
class LinearModel:
    """The coefficients of a generalised linear model over `features`. Scoring is a plain column expression."""

    coefficients: dict[str, float]

    @classmethod
    def fit(cls, quarters: DataFrame, label: Column, family: str) -> LinearModel:
        """Fit on the quarters that ended by the cutoff. If there are none, all coefficients are 0.

        History columns count whole days, so their cardinality is bounded by the date range. Identical examples
        are collapsed into one weighted row, so each solver iteration scans only the distinct examples.
        """
        training_df = materialize(
            training_rows(quarters)
            .groupBy(*HISTORY_COLUMNS, label.cast("double").alias("label"))
            .count()
        )
        if training_df.isEmpty():
            return cls(dict.fromkeys([INTERCEPT, *features()], 0.0))
        examples = training_df.select(
            array_to_vector(F.array(*features().values())).alias("features"),
            "label",
            "count",
        )
        examples.persist()
        try:
            fitted = GeneralizedLinearRegression(
                family=family, regParam=L2_PENALTY, weightCol="count"
            ).fit(examples)
        finally:
            examples.unpersist()
        coefficients = zip(
            [INTERCEPT, *features()], [fitted.intercept, *fitted.coefficients]
        )
        return cls(
            {
                term: round(float(value), COEFFICIENT_DECIMALS)
                for term, value in coefficients
            }
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LinearModel:
        """Load a model serialized by `as_table`."""
        return cls(dict(table.collect()))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per term."""
        return create_local_dataframe(
            spark, self.coefficients.items(), "term string, coefficient double"
        )

    def predictor(self) -> Column:
        """Return the linear predictor (the prediction on the link scale)."""
        terms = (
            feature * self.coefficients[name] for name, feature in features().items()
        )
        return sum(terms, F.lit(self.coefficients[INTERCEPT]))
