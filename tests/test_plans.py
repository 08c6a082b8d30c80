"""Tests that the physical plans of the most expensive steps keep the optimizations they need to scale."""

from __future__ import annotations

import re

import pytest

from sendworth.enrichment.regrain import roll_up_invoices
from sendworth.jobs import JOBS
from sendworth.models.customers import customer_activity
from sendworth.models.rfm import customer_rfm
from sendworth.models.staging import read_staged
from sendworth.sources.scratch import materialize
from sendworth.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_roll_up_invoices_pushes_down_filters_and_prunes_product_columns(
    spark, plan_of, sample_dir
):
    plan = plan_of(roll_up_invoices(read_table(spark, sample_dir, "invoice_lines")))
    assert not get_scanned_columns(plan) & {"stock_code", "description"}
    assert re.search(
        r"PushedFilters: .*GreaterThan\(quantity,0\).*GreaterThan\(price,0.0\)", plan
    )
    assert plan.index("RLIKE") > plan.index("partial_sum")


def test_customer_activity_distributes_skewed_sender_across_partitions(
    spark_at_scale, plan_of, sample_dir
):
    plan = plan_of(customer_activity(read_staged(spark_at_scale, sample_dir)))
    assert get_scanned_columns(plan) == {
        "transfer_id",
        "customer_id",
        "transfer_ts",
        "dest_currency",
        "send_amount_gbp",
    }
    assert re.search(r"hashpartitioning\(customer_id#\d+, transfer_id#\d+", plan)


def test_rfm_scoring_does_not_shuffle_customer_rows(spark, plan_of, sample_dir):
    plan = plan_of(
        customer_rfm(materialize(customer_activity(read_staged(spark, sample_dir))))
    )
    assert "Exchange" not in plan.split("===== Subqueries =====")[0]


def test_lookup_is_broadcast_when_small_and_salted_when_large(
    spark, spark_at_scale, plan_of, sample_dir
):
    broadcast_plan, salted_plan = (
        plan_of(JOBS["price_transfers"](session, sample_dir))
        for session in (spark, spark_at_scale)
    )
    assert (
        "BroadcastHashJoin" in broadcast_plan
        and "hashpartitioning" not in broadcast_plan
    )
    assert re.search(r"hashpartitioning\(corridor#\d+, _salt#\d+", salted_plan)
