from __future__ import annotations

from sendworth.operators.joins import BROADCAST_BYTES_SETTING
from sendworth.plans.landing import LandedTables
from sendworth.plans.refresh import upsert_feed
from tests.helpers import sorted_rows, create_input_df


def transfers(spark, table: str, ids, amount: float):
    """Create a DataFrame of synthetic transfers or feed records."""
    common_fields = {
        "customer_id": "a",
        "corridor": "A -> B",
        "send_amount_gbp": amount,
    }
    rows = [
        common_fields | {"feed_id": n, "transfer_id": None if n is None else str(n)}
        for n in ids
    ]
    return create_input_df(spark, table, rows)


def test_upsert_avoids_shuffling_full_landed_rows_when_feed_exceeds_broadcast_threshold(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "4000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    existing_df = transfers(session, "transfers", [None, 1, 1, 2, 3, 3, 4], 1.0)
    landed = LandedTables(
        existing_df,
        create_input_df(session, "corridors", []),
        create_input_df(session, "fx_rates", []),
    )

    merged_df = upsert_feed(
        landed, transfers(session, "transfer_feed", range(3, 10_000), 2.0)
    ).transfers
    merged_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    unchanged = [(n, 1.0) for n in (None, "1", "1", "2")]
    upserted = [(str(n), 2.0) for n in range(3, 10_000)]
    assert sorted_rows(
        merged_df.select("transfer_id", "send_amount_gbp")
    ) == sorted_rows(unchanged + upserted)
