"""Link customer accounts that share invoices, so that a single sender's value is not split across ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.enrichment.cleaning import has_customer
from sendworth.enrichment.regrain import partial_transfers
from sendworth.functions.money import to_pennies, to_pounds
from sendworth.operators.components import connected_components
from sendworth.operators.joins import lookup_join
from sendworth.session import run_concurrently
from sendworth.sources.scratch import materialize


def linked_groups(lines: DataFrame) -> DataFrame:
    """Return each customer with the minimum id, size and valid volume of their connected component.

    Customers who share an invoice are each linked to its minimum customer id, which avoids pairwise edges.
    """
    node = F.col("customer_id").cast("bigint").alias("node")
    invoice_customers = materialize(
        lines.filter(has_customer()).select("invoice", node).distinct()
    )
    transfer_volumes = partial_transfers(lines).select(
        node, to_pennies("send_amount_gbp").alias("volume")
    )
    volumes = invoice_customers.select("node", F.lit(0).alias("volume")).union(
        transfer_volumes
    )
    accounts, components = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            volumes.groupBy("node").agg(F.sum("volume").alias("volume"))
        ),
        lambda: connected_components(_build_edges(invoice_customers)),
    )
    members = materialize(
        accounts.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    group_totals = members.groupBy("root").agg(
        F.count("*").alias("group_size"),
        to_pounds(F.sum("volume")).alias("group_volume_gbp"),
    )
    return lookup_join(members, group_totals, ["root"]).select(
        F.col("node").cast("string").alias("customer_id"),
        F.col("root").cast("string").alias("group_id"),
        "group_size",
        "group_volume_gbp",
    )


def _build_edges(invoice_customers: DataFrame) -> DataFrame:
    shared_invoices = (
        invoice_customers.groupBy("invoice")
        .agg(F.min("node").alias("smallest"), F.count("*").alias("customers"))
        .filter(F.col("customers") > 1)
    )
    return lookup_join(invoice_customers, shared_invoices, ["invoice"], "inner").select(
        "node", "smallest"
    )
