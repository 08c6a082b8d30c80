"""Cluster customers by recency, frequency and monetary value (RFM) to validate the rule-based segments."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendworth.functions.draws import SEED
from sendworth.functions.money import sum_pounds
from sendworth.sources.tables import create_local_dataframe

NUM_CLUSTERS = 5
MEASURES = ("recency_days", "frequency", "monetary_gbp")
MODEL_SCHEMA = "cluster_id bigint, measure string, log_mean double, log_deviation double, centre double"

MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 0.002
CELLS_PER_DEVIATION = 20
CELL_PARTITIONS = 4
# Floating-point sums vary slightly with summation order; rounding keeps reruns deterministic.
DECIMALS = 8


@dataclass(frozen=True)
class ClusterModel:
    """K-means centroids over standardised log RFM features, in descending order of mean monetary value."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]
    centres: tuple[tuple[float, ...], ...] = ()

    @classmethod
    def fit(
        cls, customers: DataFrame, num_clusters: int = NUM_CLUSTERS
    ) -> ClusterModel:
        """Fit k-means on materialized customer metrics. The same input gives the same model on any Spark cluster."""
        means, stddevs = (
            F.array(*(agg_func(feature) for feature in _log_features()))
            for agg_func in (F.avg, F.stddev_pop)
        )
        num_customers, means, stddevs = customers.agg(
            F.count("*"), means, stddevs
        ).first()
        if num_customers == 0:
            return cls((0.0,) * len(MEASURES), (0.0,) * len(MEASURES))
        model = cls(_round_values(means), _round_values(stddevs))
        model = replace(model, centres=model._find_centres(customers, num_clusters))
        mean_values = (
            customers.groupBy(model.cluster_id())
            .agg(sum_pounds("monetary_gbp") / F.count("*"))
            .collect()
        )
        ranked_clusters = sorted(
            mean_values,
            key=lambda cluster: (-cluster[1], model.centres[cluster[0] - 1]),
        )
        return replace(
            model,
            centres=tuple(
                model.centres[cluster_id - 1] for cluster_id, _ in ranked_clusters
            ),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> ClusterModel:
        """Load a model serialized by `as_table`, to assign new customers to the same clusters."""
        rows = sorted(
            table.collect(),
            key=lambda row: (row.cluster_id, MEASURES.index(row.measure)),
        )
        clusters = [
            list(cluster) for _, cluster in groupby(rows, lambda row: row.cluster_id)
        ]
        return cls(
            tuple(row.log_mean for row in clusters[0]),
            tuple(row.log_deviation for row in clusters[0]),
            tuple(tuple(row.centre for row in cluster) for cluster in clusters),
        )

    def coordinates(self) -> list[Column]:
        """Return the standardised feature columns. Zero-variance features are set to 0."""
        feature_stats = zip(_log_features(), self.means, self.deviations)
        return [
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in feature_stats
        ]

    def cluster_id(self) -> Column:
        """Return the 1-based index of each customer's nearest centroid."""
        point = self.coordinates()
        distances = F.array(
            *(
                sum(F.pow(x - c, 2) for x, c in zip(point, centre))
                for centre in self.centres
            )
        )
        distances = distances.cast("array<double>")
        return F.array_position(distances, F.array_min(distances))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaling parameters and centroids as one row per cluster and measure."""
        rows = [
            (cluster_id, *values)
            for cluster_id, centre in enumerate(self.centres, start=1)
            for values in zip(MEASURES, self.means, self.deviations, centre)
        ]
        return create_local_dataframe(spark, rows, MODEL_SCHEMA)

    def _find_centres(
        self, customers: DataFrame, num_clusters: int
    ) -> tuple[tuple[float, ...], ...]:
        """Run weighted k-means on the cell means of a fine grid, whose size does not grow with the customer count."""
        cell = F.struct(
            *(F.floor(x * CELLS_PER_DEVIATION) for x in self.coordinates())
        ).alias("cell")
        cell_mean = F.array(*(F.round(F.avg(x), DECIMALS) for x in self.coordinates()))
        # K-means initialization samples per partition, so partitioning and row order must depend only on the cells.
        cells = (
            customers.groupBy(cell)
            .agg(
                array_to_vector(cell_mean).alias("features"),
                F.count("*").alias("customers"),
            )
            .repartition(CELL_PARTITIONS, "cell")
            .sortWithinPartitions("cell")
        )
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters,
            weightCol="customers",
            solver="row",
            seed=SEED,
            maxIter=MAX_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
        )
        cells.persist()
        try:
            return tuple(
                _round_values(centre) for centre in kmeans.fit(cells).clusterCenters()
            )
        finally:
            cells.unpersist()


def _log_features() -> list[Column]:
    return [F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES]


def _round_values(values: Iterable[float]) -> tuple[float, ...]:
    return tuple(round(float(value), DECIMALS) for value in values)
