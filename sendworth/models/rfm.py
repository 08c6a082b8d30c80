"""Score customers on recency, frequency and monetary value (RFM) and assign each to one of five segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.functions import ColumnOrName
from sendworth.functions.money import to_pennies
from sendworth.models.customers import derive_customer_metrics
from sendworth.operators.ranking import NtileSpec, with_ntiles

QUINTILES = 5
DECILES = 10
SCORES = ("r_score", "f_score", "m_score")
SEGMENTS = CHAMPIONS, LOYAL, AT_RISK, HIBERNATING, REGULAR = (
    "Champions",
    "Loyal",
    "At Risk",
    "Hibernating",
    "Regular",
)


def rfm_segment() -> Column:
    """Return an expression that maps the three RFM scores to a segment.

    Frequency and monetary value take precedence over recency: an inactive high-value customer is Loyal, never At Risk.
    """
    max_fm_score = F.greatest("f_score", "m_score")
    high_value_segment = F.when(F.least(*SCORES) >= 4, CHAMPIONS).otherwise(LOYAL)
    lapsed_segment = F.when(max_fm_score >= 3, AT_RISK).otherwise(HIBERNATING)
    return (
        F.when(max_fm_score >= 4, high_value_segment)
        .when(F.col("r_score") <= 2, lapsed_segment)
        .otherwise(REGULAR)
    )


def top_decile_spec(measure: ColumnOrName) -> NtileSpec:
    """Return an ntile spec whose bucket 1 holds the top 10% of customers by `measure`, rounded up."""
    return NtileSpec(measure, DECILES, descending=True, first_only=True)


def with_rfm_scores(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the three quintile scores, the top-decile flag and the segment to materialized customer metrics.

    5 is the best score. Buckets are assigned by row position, so tied customers can fall into different buckets;
    the customer id breaks ties to keep the result deterministic. Customers are ranked within each `by` group.
    """
    monetary_pennies = to_pennies("monetary_gbp")
    ntile_specs = {
        "r_score": NtileSpec(
            F.unix_date("last_transfer_date"), QUINTILES, few_values=True
        ),
        "f_score": NtileSpec("frequency", QUINTILES, few_values=True),
        "m_score": NtileSpec(monetary_pennies, QUINTILES),
        "_decile": top_decile_spec(monetary_pennies),
    }
    return (
        with_ntiles(metrics, ntile_specs, "customer_id", by)
        .withColumns(
            {
                "is_high_value_top_decile": F.col("_decile") == 1,
                "rfm_segment": rfm_segment(),
            }
        )
        .drop("_decile")
    )


def customer_rfm(activity: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the customer mart from materialized `customer_activity`, passing through `extra_cols`."""
    return with_rfm_scores(derive_customer_metrics(activity, *extra_cols)).select(
        "customer_id",
        "first_transfer_date",
        "last_transfer_date",
        "recency_days",
        "frequency",
        "monetary_gbp",
        "avg_send_gbp",
        F.col("dest_currency").alias("top_currency"),
        *SCORES,
        "is_high_value_top_decile",
        "rfm_segment",
        *extra_cols,
    )
