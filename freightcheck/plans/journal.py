"""Post paid freight to the ledger, split by the store that received the goods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightcheck.functions.cells import MONEY, utc_date
from freightcheck.plans.batch import read_stored, write_partition
from freightcheck.plans.payments import not_in_other_runs

JOURNAL = "freight_journal"


def journal_entries(released: DataFrame, lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Billed cost of each released invoice for each store on its lines.

    A line belongs to the store of its transfer order. Parcels and lines
    without a known order have no store and share one entry, so the entries of
    an invoice add up to what it bills. Lines are added up by order first, so
    only one row for each order of an invoice looks up its store.
    """
    invoices = released.select(F.col("invoice_path").alias("path"), "invoice_type")
    order = F.when((F.col("kind") != "PARCEL") & F.col("order_matched"), F.col("order_key"))
    by_order = (lines.join(invoices, ["path", "invoice_type"], "left_semi").groupBy("path", order.alias("tor_no"))
                .agg(F.count("*").alias("n"), F.sum("billed").alias("billed")))
    by_store = (by_order.join(lookup.select("tor_no", F.col("to_code").alias("store_no")), "tor_no", "left")
                .groupBy(F.col("path").alias("invoice_path"), "store_no")
                .agg(F.sum("n").alias("line_count"), F.coalesce(F.sum("billed"), F.lit(0)).cast(MONEY).alias("amount")))
    month = F.trunc(utc_date(F.col("approved_at"), released.sparkSession), "month")
    return released.join(by_store, "invoice_path").select(
        month.alias("month"), "invoice_path", "invoice_type", "invoice_id", "store_no", "line_count", "amount")


def post_entries(entries: DataFrame, target: str, run_id: int) -> None:
    """Add entries to the journal under ``target``, without invoices that another run posted.

    A run repeated with its own id replaces its entries.
    """
    write_partition(not_in_other_runs(entries, target, JOURNAL, run_id), target, JOURNAL, run_id)


def posted_entries(spark: SparkSession, target: str) -> DataFrame:
    """The entries of all runs."""
    return read_stored(spark, target, JOURNAL).drop("batch_id")
