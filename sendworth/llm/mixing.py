"""Mix sources to target weights by entropy balancing (Hainmueller, Political Analysis 2012).

Each document gets a sampling rate: its expected number of copies. The rates minimise relative entropy to sampling
each document once, subject to per-source token targets and a cap on copies. The solution is an exponential tilt,
`min(cap, exp(tilt * size))`, where the per-source tilts minimise a convex dual, solved with Newton's method.

Tilting by size meets a target while changing few documents: an upsampled source repeats its long documents first,
and a downsampled source drops them first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.llm.frames import stored, unique_column_name
from sendworth.operators.joins import lookup_join
from sendworth.sources.scratch import release
from sendworth.sources.tables import create_local_dataframe

MAX_SOURCES = 1_000_000
MAX_ITERATIONS = 200
TOLERANCE = 1e-7
STRIPE_DOCUMENTS = 256

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def balance_sources(
    doc_sizes: DataFrame, weights: Weights, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Compute the number of copies to sample for each (doc_id, source, size) row, where size is its token count.

    The token budget, `budget` times the corpus size, is split across sources by `weights`: either a mapping, in which
    missing sources default to 0, or a function of the list of sources in code point order, null last. Targets are
    capped at `max_copies` times the source size, and the excess is redistributed. Adds `source_size`, `target`,
    `rate` and the integer `copies`.

    A null source is treated as its own source. Rows with a null or zero size are never sampled, and long documents
    are never split. Duplicate rows count separately and may be rounded differently. The result is deterministic, and
    empty input gives empty output. Raises ValueError if there are more than `MAX_SOURCES` sources.
    """
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    histogram = stored(
        doc_sizes.groupBy(
            F.col("source").cast("string").alias("source"), size.alias("size")
        ).count()
    )
    sources, token_counts, doc_counts = _collect_source_totals(histogram)
    source_weights = (
        weights(sources)
        if callable(weights)
        else [weights.get(source, 0) for source in sources]
    )
    targets = compute_capped_targets(
        np.array(source_weights, float),
        max_copies * token_counts.astype(float),
        budget * token_counts.sum(),
    )
    tilts = _solve_dual(histogram, sources, targets, token_counts, max_copies)
    release(histogram)

    source_col, plan_col, stripe_col = (
        unique_column_name(doc_sizes, prefix) for prefix in ("source", "plan", "stripe")
    )
    stripe_counts = (doc_counts // STRIPE_DOCUMENTS + 1).tolist()
    plans = create_local_dataframe(
        doc_sizes.sparkSession,
        zip(
            sources,
            zip(token_counts.tolist(), targets.tolist(), tilts.tolist(), stripe_counts),
        ),
        f"{source_col} string, {plan_col} struct<size: bigint, target: double, tilt: double, stripes: bigint>",
    )
    doc_rates = doc_sizes.join(
        F.broadcast(plans), F.col("source").cast("string").eqNullSafe(F.col(source_col))
    ).withColumns(
        {
            "size": size,
            "source_size": F.col(plan_col)["size"],
            "target": F.col(plan_col)["target"],
            "rate": _sampling_rate(F.col(plan_col)["tilt"], size, max_copies),
            "copies": F.lit(0),
            stripe_col: F.xxhash64(
                source_col,
                F.pmod(F.xxhash64("doc_id", size), F.col(plan_col)["stripes"]),
            ),
        }
    )
    return _round_rates(
        doc_rates.drop(source_col, plan_col), stripe_col, max_copies
    ).drop(stripe_col)


def replicate_rows(balanced: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index."""
    return balanced.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def compute_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess until no target exceeds its cap."""
    if (weights < 0).any() or total < 0:
        raise ValueError("weights and budget cannot be negative")
    is_capped = np.zeros(len(weights), bool)
    while (uncapped_weight := weights[~is_capped].sum()) > 0:
        targets = np.where(
            is_capped, caps, (total - caps[is_capped].sum()) * weights / uncapped_weight
        )
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps
    return caps * is_capped


def _collect_source_totals(
    histogram: DataFrame,
) -> tuple[list[str | None], np.ndarray, np.ndarray]:
    """Return the sorted sources with their token and document counts."""
    totals = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")), F.sum("count")
    )
    rows = totals.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources; group them first")
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    return [row[0] for row in rows], *(
        np.array([row[i] for row in rows], np.int64) for i in (1, 2)
    )


def _sampling_rate(tilt: Column, size: Column, cap: int) -> Column:
    return F.when(size > 0, F.least(F.exp(tilt * size), F.lit(float(cap)))).otherwise(
        0.0
    )


def _solve_dual(
    histogram: DataFrame,
    sources: list,
    targets: np.ndarray,
    token_counts: np.ndarray,
    cap: int,
) -> np.ndarray:
    """Solve for each source's tilt, computing the dual's gradient and curvature in one aggregation per iteration.

    Each document has one source, so the Hessian is diagonal. A Newton step that leaves the interval bracketing the
    solution falls back to bisection.
    """
    low = np.full(len(sources), -50.0)
    high = np.full(len(sources), math.log(cap) + 1)
    unconverged = (targets > 0) & (targets < cap * token_counts)
    tilts = np.where(unconverged, 0.0, np.where(targets > 0, high, low))
    exponent = F.col("tilt") * F.col("size")
    tokens = (
        _sampling_rate(F.col("tilt"), F.col("size"), cap)
        * F.col("size")
        * F.col("count")
    )
    curvature = F.when(exponent <= math.log(cap), tokens * F.col("size")).otherwise(0.0)
    # Decimal sums are order-independent, which keeps the iterations deterministic.
    derivatives = [
        F.sum(term.cast("decimal(38, 10)")).cast("double")
        for term in (tokens, curvature)
    ]

    for _ in range(MAX_ITERATIONS):
        if not unconverged.any():
            return tilts
        tilt_rows = [
            (int(i), sources[i], float(tilts[i])) for i in np.flatnonzero(unconverged)
        ]
        tilts_df = create_local_dataframe(
            histogram.sparkSession, tilt_rows, "number int, source string, tilt double"
        )
        with_tilts = lookup_join(
            histogram, tilts_df, ["source"], "inner", null_safe=True
        )
        for i, expected_tokens, slope in (
            with_tilts.groupBy("number").agg(*derivatives).collect()
        ):
            gradient = expected_tokens - targets[i]
            unconverged[i] = abs(gradient) > max(TOLERANCE * targets[i], 0.01)
            if unconverged[i]:
                (high if gradient > 0 else low)[i] = tilts[i]
                next_tilt = tilts[i] - gradient / slope if slope else math.nan
                tilts[i] = (
                    next_tilt
                    if low[i] < next_tilt < high[i]
                    else (low[i] + high[i]) / 2
                )
    raise ArithmeticError(f"the tilts did not settle in {MAX_ITERATIONS} iterations")


def _round_rates(doc_rates: DataFrame, stripe_col: str, cap: int) -> DataFrame:
    """Round rates to integer copies within each stripe, longest document first, carrying the token error forward.

    Short documents thus offset the rounding error of long ones. A stripe is a bounded-size hash bucket of one source.
    """
    *input_indices, output_index = (
        doc_rates.columns.index(name) for name in (stripe_col, "size", "rate", "copies")
    )

    def round_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stripe, residual = None, 0.0
        for batch in batches:
            copies = []
            for stripe, size, rate in zip(
                *(batch[i].to_pylist() for i in input_indices)
            ):
                current_stripe, residual = (
                    stripe,
                    (residual if stripe == current_stripe else 0.0) + rate * size,
                )
                rounded = round(residual / size) if size else 0
                copies.append(min(max(rounded, math.floor(rate)), math.ceil(rate), cap))
                residual -= copies[-1] * size
            yield batch.set_column(
                output_index, batch.field(output_index), pa.array(copies, pa.int32())
            )

    ordered = doc_rates.repartition(stripe_col).sortWithinPartitions(
        stripe_col, F.desc("size"), F.xxhash64("doc_id")
    )
    # Use positional column names, because `mapInArrow` does not support arbitrary names.
    renamed = ordered.toDF(*(f"column_{i}" for i in range(len(doc_rates.columns))))
    return renamed.mapInArrow(round_stripes, renamed.schema).toDF(*doc_rates.columns)
