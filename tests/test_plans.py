"""Plan shape of every job: no Cartesian products and no Python evaluation.

Python runs only in the workbook decoder, which is not one of these jobs.
"""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest
from pyspark.sql import functions as F

from freightcheck.operators.extract import PARCEL_COLUMNS, parcel_lines
from freightcheck.operators.matching import match_orders
from freightcheck.plans import jobs
from freightcheck.plans.context import AuditPlan

SKIP = {"incremental_invoice_intake", "status_update_stream"}
NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in SKIP)
ORDERS_STAY = [
    "duplicate_billed_orders",
    "freight_accrual",
    "invoice_overlap",
    "invoice_register",
    "invoice_review_flags",
    "sales_invoice_audit",
    "sales_line_report",
    "unbilled_transfer_orders",
]
SHARED_TABLES_STORED = [
    "carrier_claims",
    "carrier_variance_overview",
]
FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_cartesian_or_python(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    found = [f for f in FORBIDDEN if f in text]
    assert not found, f"{name}: {found}"


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    text = plan_text(jobs.sales_line_extract(spark, sf0001))
    assert "PushedFilters: [IsNotNull(sheet), IsNotNull(row_no), EqualTo(sheet,Sale Orders)" in text
    text = plan_text(jobs.transfer_order_lookup(spark, sf0001))
    assert "shipment_date" not in text.split("ReadSchema")[1].split("\n")[0]


def test_stage_log_reads_no_rate_cards_or_orders(spark, sf0001):
    files = " ".join(jobs.invoice_stage_log(spark, sf0001).inputFiles())
    assert "landing_files" in files and "rate_card_sheets" not in files and "transfer_orders" not in files


def test_orders_are_not_broadcast(spark, sf0001):
    plan = AuditPlan(spark, sf0001)
    lines = spark.createDataFrame([("TOR1", "a")], "reference string, delivery_name string")
    text = plan_text(match_orders(lines, F.col("reference"), plan.order_lookup, F.col("delivery_name")))
    assert re.search(r"SortMergeJoin\nLeft keys \[1\]: \[_key", text)


@pytest.mark.parametrize("name", ORDERS_STAY)
def test_report_sends_no_orders_to_all_executors(spark, sf0001, name):
    broadcasts, scans = [], 0
    for line in getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString().split("\n"):
        depth = len(re.match(r"[ :+-]*", line)[0])
        broadcasts = [d for d in broadcasts if d < depth]
        if "BroadcastExchange" in line:
            broadcasts.append(depth)
        elif "FileScan parquet [tor_no" in line:
            scans += 1
            assert not broadcasts
    assert scans


@pytest.mark.parametrize("name", SHARED_TABLES_STORED)
def test_report_on_many_audits_has_a_small_plan(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "InMemoryRelation" not in text and "transfer_orders" not in text


@pytest.mark.parametrize("name", ["freight_accrual", "unbilled_transfer_orders"])
def test_report_on_orders_has_no_audit_in_its_plan(spark, sf0001, name):
    files = " ".join(getattr(jobs, name)(spark, sf0001).inputFiles())
    assert "transfer_orders" in files and "sheet_rows" not in files and "ocr_pages" not in files


def test_stored_plan_extracts_each_document_once(spark, sf0001):
    plan = AuditPlan(spark, sf0001, store=True)
    for table in (plan.registered, plan.quarantine, plan.linehaul_lines):
        files = " ".join(table.inputFiles())
        assert files and "sheet_rows" not in files and "ocr_pages" not in files
    # Compressed cells look small, but only their headers and counts are sent to all executors.
    assert "BuildLeft" not in plan_text(plan.linehaul_lines)


def test_stored_headers_register_the_same_invoices(spark, sf0001):
    # Made-up workbooks: rows that come twice, and covers without a number, a path or any text.
    cover = [("a.xlsx", [None, "Invoice 12"]), ("a.xlsx", [None, "Invoice 12"]), ("b.xlsx", [None, None]),
             ("", [None, "Invoice 13"]), (None, [None, "Invoice 14"]), ("c.xlsx", [])]
    sheets = spark.createDataFrame([(path, "Cover", 0, 1, cells) for path, cells in cover],
                                   "path string, sheet string, sheet_no int, row_no int, cells array<string>")
    uploads = spark.createDataFrame([(i, path, kind) for i, (path, kind) in enumerate([
        ("a.xlsx", "COLDCHAIN"), ("a.xlsx", "COLDCHAIN"), ("b.xlsx", "COLDCHAIN"), ("", "COLDCHAIN"), ("c.xlsx", "OTHER"),
        (None, "COLDCHAIN")])], "upload_id long, path string, invoice_type string").selectExpr(
        "*", "timestamp'2024-01-01' AS uploaded_at", "1L AS n_bytes")
    found = []
    for store in (False, True):
        plan = AuditPlan(spark, sf0001, inputs={"sheet_rows": sheets, "landing_files": uploads}, store=store)
        found.append((sorted(map(str, plan.registered.collect())), sorted(map(str, plan.quarantine.collect()))))
        assert sorted((r.invoice_path, r.invoice_id) for r in plan.registered.collect()) == [("", 13), ("a.xlsx", 12)]
    assert found[0] == found[1]


def test_lines_of_one_statement_are_dealt_out(spark):
    names = list(PARCEL_COLUMNS.values())
    line = [{"FROM STATE": "NSW", "TO STATE": "NSW", "BILLED WEIGHT": "1"}.get(n, "7") for n in names]
    rows = spark.range(1, 40_000).select(F.col("id").cast("int").alias("row_no"), F.array(*map(F.lit, line)).alias("cells"))
    head = spark.createDataFrame([(0, names)], "row_no int, cells array<string>")
    sheet = head.union(rows).select(F.lit("made-up.xlsx").alias("path"), F.lit("Invoice Detail").alias("sheet"), "*")
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        sizes = [r["count"] for r in parcel_lines(sheet).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 39_999 and max(sizes) < 30_000
