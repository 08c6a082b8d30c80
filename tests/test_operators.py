"""Tests comparing distributed operators with single-task windows and plain Python on data with many ties and hot keys."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sendworth.operators import quantiles
from sendworth.operators.asof import asof_join
from sendworth.operators.components import connected_components
from sendworth.operators.distribution import (
    percent_rank,
    sum_first_n,
    value_distribution,
)
from sendworth.operators.joins import BROADCAST_BYTES_SETTING, lookup_join
from sendworth.operators.quantiles import exact_quantiles
from sendworth.operators.ranking import (
    SMALL_VALUE,
    NtileSpec,
    with_ntiles,
    with_position,
)
from sendworth.sources.scratch import materialize
from sendworth.sources.tables import create_local_dataframe
from tests.compare import assert_tables_equal
from tests.helpers import sorted_rows

GROUP_SIZES = {
    "one": 1,
    "three": 3,
    "five": 5,
    "seven": 7,
    "twelve": 12,
    None: 30,
    "large": 2_003,
}


@pytest.fixture
def tied(session):
    rng = random.Random(1)
    groups = [group for group, size in GROUP_SIZES.items() for _ in range(size)]
    values = (
        rng.choice([1, 1, 1, 0, None, rng.randrange(-50, 50), rng.randrange(10**12)])
        for _ in groups
    )
    rows = zip(groups, map(str, range(len(groups))), values)
    return materialize(
        create_local_dataframe(
            session, rows, "market string, id string, value bigint"
        ).repartition(5)
    )


@pytest.mark.parametrize("by", [[], ["market"]])
def test_with_ntiles_matches_window_ntile(tied, by):
    specs = {
        "up": NtileSpec("value", 5),
        "down": NtileSpec("value", 7, descending=True, few_values=True),
        "top": NtileSpec("value", 10, descending=True, first_only=True),
    }
    asc_window, desc_window = (
        Window.partitionBy(*by).orderBy(sort_fn("value"), "id")
        for sort_fn in (F.asc_nulls_last, F.desc_nulls_last)
    )
    ntiles = (
        F.ntile(5).over(asc_window),
        F.ntile(7).over(desc_window),
        F.least(F.ntile(10).over(desc_window), F.lit(2)),
    )
    expected_df = tied.withColumns(
        {name: bucket.cast("bigint") for name, bucket in zip(specs, ntiles)}
    )
    assert_tables_equal(with_ntiles(tied, specs, "id", by), expected_df)


def test_with_ntiles_matches_window_ntile_across_group_sizes(spark):
    rng = random.Random(8)
    ids = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product("19é😀", repeat=size)
    ]
    values = [
        None,
        -SMALL_VALUE,
        -1,
        0,
        1,
        1,
        1,
        SMALL_VALUE - 1,
        SMALL_VALUE,
        10**9,
        10**9 + 1,
    ]
    rows = [
        (size, row_id, rng.choice(values))
        for size in range(len(ids))
        for row_id in rng.sample(ids, size)
    ]
    df = create_local_dataframe(spark, rows, "size int, id string, value bigint")
    window = Window.partitionBy("size").orderBy(F.asc_nulls_last("value"), "id")
    expected_df = df.withColumn("bucket", F.ntile(5).over(window).cast("bigint"))
    assert_tables_equal(
        with_ntiles(df, {"bucket": NtileSpec("value", 5)}, "id", ["size"]), expected_df
    )


@pytest.mark.parametrize("by", [[], ["market"]])
def test_with_position_matches_row_number(tied, by):
    order_by = [F.desc("value"), F.asc("id")]
    window = Window.partitionBy(*by)
    expected_df = tied.withColumns(
        {
            "position": F.row_number().over(window.orderBy(*order_by)).cast("bigint"),
            "group_size": F.count("*").over(window),
        }
    )
    assert_tables_equal(with_position(tied, order_by, by), expected_df)


def test_with_position_distributes_tied_rows_across_partitions(spark_at_scale):
    df = spark_at_scale.range(30_000).select(
        F.lit(1).alias("value"), F.concat(F.lit("sender-"), "id").alias("id")
    )
    files = with_position(df, [F.col("value"), F.col("id")]).inputFiles()
    assert max(spark_at_scale.read.parquet(file).count() for file in files) < 15_000


def test_tied_values_share_percent_rank(tied):
    window = Window.partitionBy("market").orderBy(F.desc("value"))
    expected_df = (
        tied.dropna(subset="value")
        .select("market", "value", F.percent_rank().over(window))
        .distinct()
    )
    distribution_df = value_distribution(tied, "value", by=["market"], descending=True)
    assert sorted_rows(
        distribution_df.select("market", "value", percent_rank())
    ) == sorted_rows(expected_df)


def test_sum_first_n_handles_ties_at_cutoff(tied):
    values = sorted(row.value for row in tied.collect() if row.value is not None)
    counts = [0, 1, len(values) // 2, len(values) + 1]
    sums = (
        value_distribution(tied, "value")
        .agg(*(sum_first_n(F.lit(count)) for count in counts))
        .first()
    )
    assert list(sums) == [sum(values[:count]) for count in counts]


def test_quantiles_are_exact(tied):
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    values_by_market = {}
    for market, _, value in tied.dropna(subset="value").collect():
        values_by_market.setdefault(market, []).append(value)
    actual = {
        market: stats
        for market, *stats in exact_quantiles(
            tied, "value", probabilities, ["market"]
        ).collect()
    }
    assert actual == {
        market: pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))], rel=1e-12
        )
        for market, values in values_by_market.items()
    }


def test_exact_quantiles_avoids_single_task_sort_for_narrow_value_range(
    spark, monkeypatch
):
    pruning_results = []
    original_fn = quantiles._near_places
    monkeypatch.setattr(
        quantiles,
        "_near_places",
        lambda *args: pruning_results.append(original_fn(*args)) or pruning_results[-1],
    )
    ratios_df = spark.range(1_000_001).select((1 + F.col("id") / 2**40).alias("ratio"))
    assert sorted_rows(exact_quantiles(ratios_df, "ratio", {"median": 0.5})) == [
        (1_000_001, 1 + 500_000 / 2**40)
    ]
    assert pruning_results[0][1] == 1_000_001 and pruning_results[-1][0].count() < 1_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_matches_standard_join(session, how, null_safe):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 50
    )
    df = session.range(6_000, numPartitions=6).withColumn("key", join_key)
    lookup_df = create_local_dataframe(
        session,
        [(None, -1), *((n, n * n) for n in range(5, 70, 2))],
        "key bigint, square bigint",
    )
    right_df = lookup_df.withColumnRenamed("key", "other")
    join_condition = (
        F.col("key").eqNullSafe(F.col("other"))
        if null_safe
        else F.col("key") == F.col("other")
    )
    assert_tables_equal(
        lookup_join(df, lookup_df, ["key"], how, null_safe),
        df.join(right_df, join_condition, how).drop("other"),
    )


def test_lookup_join_distributes_hot_key_for_large_table(spark_at_scale):
    df = spark_at_scale.range(30_000, numPartitions=12).select(
        F.greatest(F.col("id") % 100, F.lit(80)).alias("key")
    )
    joined_df = lookup_join(df, spark_at_scale.range(100).toDF("key"), ["key"], "inner")
    hot_key_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 80))
        .collect()
    )
    assert sum(n for _, n in hot_key_counts) == 24_300
    assert max(n for _, n in hot_key_counts) < 0.7 * 24_300


def test_lookup_join_distributes_hot_key_from_single_input_partition(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    ids_df = session.range(40_000, numPartitions=2).toDF("transfer_id")
    skewed_df = ids_df.withColumn("key", F.greatest("transfer_id", F.lit(19_999)))
    joined_df = lookup_join(
        skewed_df, session.range(40_000).toDF("key"), ["key"], "inner"
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 8_000


def test_lookup_join_reuses_materialized_table(spark_at_scale):
    lookup_df = materialize(
        spark_at_scale.range(20).select((F.col("id") % 10).alias("key"), "id")
    )
    joined_df = lookup_join(
        spark_at_scale.range(3_000).select(F.least("id", F.lit(9)).alias("key")),
        lookup_df,
        ["key"],
    )
    assert set(lookup_df.inputFiles()) <= set(joined_df.inputFiles())
    assert joined_df.count() == 6_000


def test_asof_join_matches_latest_row_at_or_before_event(session):
    rng = random.Random(2)
    schema = "key string, time timestamp_ntz, id bigint"
    timestamps = [
        None,
        *(datetime(2024, 1, 1) + timedelta(hours=7 * n) for n in range(60)),
    ]
    events, history = (
        [
            (rng.choice([*"aaaabc", None]), rng.choice(timestamps), n)
            for n in range(size)
        ]
        for size in (200, 60)
    )

    def find_latest_id(key, time):
        candidates = [
            (ts, n)
            for history_key, ts, n in history
            if key and time and ts and history_key == key and ts <= time
        ]
        return max(candidates)[1] if candidates else None

    dfs = (create_local_dataframe(session, rows, schema) for rows in (events, history))
    matched_df = asof_join(*dfs, ["key"], "time", ["id"]).select("id", "match.id")
    assert sorted_rows(matched_df) == sorted_rows(
        [(n, find_latest_id(key, time)) for key, time, n in events]
    )


def test_connected_components_handles_long_chains_and_hubs(session):
    rng = random.Random(3)
    chain = rng.sample(range(-100, 100), 200)
    hub = 1_200
    edges = [
        *zip(chain, chain[1:]),
        *((hub, leaf) for leaf in range(1_000, 1_400)),
        (5_000, 5_000),
        (None, 6_000),
    ]
    expected = [(node, -100) for node in range(-99, 100)] + [
        (node, 1_000) for node in range(1_001, 1_400)
    ]
    assert sorted_rows(
        connected_components(
            create_local_dataframe(session, edges * 2, "a bigint, b bigint")
        )
    ) == sorted_rows(expected)
