"""Predict each sender's transfer volume for the next quarter.

The prediction is the expected number of active days times the spend per active day. The regression targets
active days because they are bounded, so outlier senders or amounts cannot dominate the fit.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendworth.functions.money import to_pennies, to_pounds, sum_pounds
from sendworth.learning.outlook import LinearModel, training_rows, scoring_rows
from sendworth.models.rfm import top_decile_spec
from sendworth.operators.ranking import with_ntiles

QUARTER_DAYS = 92
# Pseudo-count of active days used to shrink a sender's daily spend toward the population mean.
PRIOR_ACTIVE_DAYS = 1


@dataclass(frozen=True)
class ValueModel:
    """A Poisson regression for active days, the mean spend per active day in pennies, and a calibration factor."""

    activity: LinearModel
    usual_spend: float
    calibration: float = 1.0

    @classmethod
    def fit(cls, quarters: DataFrame) -> ValueModel:
        """Fit on the quarters that ended by the cutoff.

        Active days and spend are not independent, so their product is calibrated to the actual training total.
        """
        training_df = training_rows(quarters)
        mean_daily_spend = training_df.agg(
            F.sum(F.floor(_clamped_past_volume() / F.col("active_days"))) / F.count("*")
        ).first()[0]
        model = cls(
            LinearModel.fit(quarters, F.col("next_active_days"), "poisson"),
            mean_daily_spend or 0.0,
        )
        actual, predicted = training_df.agg(
            F.sum("next_volume"), F.sum(model.volume())
        ).first()
        return (
            replace(model, calibration=actual / predicted)
            if predicted and actual > 0
            else model
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> ValueModel:
        """Load a model serialized by `as_table`."""
        terms = LinearModel.from_table(table).coefficients
        mean_daily_spend = terms.pop("usual_spend")
        calibration = terms.pop("calibration")
        return cls(LinearModel(terms), mean_daily_spend, calibration)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per term."""
        terms = {
            **self.activity.coefficients,
            "usual_spend": self.usual_spend,
            "calibration": self.calibration,
        }
        return LinearModel(terms).as_table(spark)

    def volume(self) -> Column:
        """Return the predicted volume in pennies for each row from `build_sender_quarters`."""
        daily_spend = (
            _clamped_past_volume() + self.usual_spend * PRIOR_ACTIVE_DAYS
        ) / (F.col("active_days") + PRIOR_ACTIVE_DAYS)
        active_days = F.least(F.exp(self.activity.predictor()), F.lit(QUARTER_DAYS))
        return F.rint(active_days * daily_spend * self.calibration).cast("bigint")


def predict_value(quarters: DataFrame, model: ValueModel) -> DataFrame:
    """Return the senders as of the cutoff with `past_volume_gbp` and `predicted_volume_gbp`."""
    return scoring_rows(quarters).withColumns(
        {
            "past_volume_gbp": to_pounds("past_volume"),
            "predicted_volume_gbp": to_pounds(model.volume()),
        }
    )


def evaluate_value_model(predictions: DataFrame) -> DataFrame:
    """Return one row of predicted and actual totals, plus actuals for the top decile by predicted and past volume."""
    decile_specs = {
        name: top_decile_spec(to_pennies(f"{name}_volume_gbp"))
        for name in ("predicted", "past")
    }
    top_decile_volumes = {
        name: F.sum(F.when(F.col(name) == 1, F.col("next_volume")))
        for name in decile_specs
    }
    return with_ntiles(predictions, decile_specs, "customer_id").agg(
        sum_pounds("predicted_volume_gbp").alias("predicted_total_gbp"),
        to_pounds(F.sum("next_volume")).alias("real_total_gbp"),
        *(
            to_pounds(top_decile_volumes[name]).alias(f"top_by_{name}_sent_gbp")
            for name in decile_specs
        ),
    )


def _clamped_past_volume() -> Column:
    return F.greatest("past_volume", F.lit(0))
