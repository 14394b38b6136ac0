"""Per-line reports and per-invoice variance summaries.

"Matched" differs by line kind and between the line report and the
summary; each kind states its own billed and expected amounts, eligibility
and match rule here. A summary is a single conditional aggregation per
invoice path over its lines, left-joined from the register so that an
invoice without lines still gets a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightcheck.functions.cells import MONEY, agrees, disagrees, money, reasons, utc_date

# Reason labels of the line reports, spaces included.
RATE_REASON = "Rate  Not Matched"
TOR_REASON = " TOR Not Found "
ROUTE_REASON = "Route Not Matched"
CARD_REASON = "Rate card not found"
ARTICLE_REASON = " Article ID Not Found "
MATCHED = "MATCHED"
NOT_MATCHED = "NOT MATCHED"
DEMURRAGE = "DEMURRAGE"


def _status(billed: Column, expected: Column, *flags: Column) -> Column:
    ok = agrees(billed, expected)
    for f in flags:
        ok = ok & f
    return F.when(ok, F.lit(MATCHED)).otherwise(F.lit(NOT_MATCHED))


def _one(df: DataFrame, invoice_id: int | None) -> DataFrame:
    return df if invoice_id is None else df.filter(F.col("invoice_id") == invoice_id)


def sales_line_report(sales: DataFrame, invoice_id: int | None = None) -> DataFrame:
    billed, expected = F.col("charge"), F.col("calculated")
    return _one(sales, invoice_id).select(
        "invoice_type", "invoice_id", "path", "row_no", "reference", "delivery_name", "charge_description",
        F.col("charge").alias("total_charges"), "calculated", "route_matched", "tor_matched",
        _status(billed, expected, F.col("route_matched"), F.col("tor_matched")).alias("status"),
        reasons((disagrees(billed, expected), RATE_REASON), (~F.col("tor_matched"), TOR_REASON),
                (~F.col("route_matched"), ROUTE_REASON), (~F.col("rate_matched"), CARD_REASON))
        .alias("description"))


def consignment_line_report(consignments: DataFrame, invoice_id: int | None = None) -> DataFrame:
    billed = (F.col("base_charges") + F.col("fuel_charges")).cast(MONEY)
    expected = (F.col("pallet_calculated") + F.col("carton_calculated")).cast(MONEY)
    return _one(consignments, invoice_id).select(
        "invoice_type", "invoice_id", "path", "row_no", "suburb", "reference", "charge_description",
        "carton_count", "pallet_count", billed.alias("total_charges"), expected.alias("calculated"),
        _status(billed, expected, F.col("route_matched"), F.col("tor_matched")).alias("status"),
        reasons((disagrees(billed, expected), RATE_REASON), (~F.col("tor_matched"), TOR_REASON),
                (~F.col("route_matched"), ROUTE_REASON), (~F.col("rate_matched"), CARD_REASON))
        .alias("description"))


def linehaul_line_report(linehaul: DataFrame, invoice_id: int | None = None) -> DataFrame:
    billed, expected = F.col("excl_gst"), F.col("calculated")
    status = F.when(F.col("is_demurraged"), F.lit(DEMURRAGE)).otherwise(
        _status(billed, expected, F.col("route_matched"), F.col("tor_matched"), F.col("rate_matched")))
    return _one(linehaul, invoice_id).select(
        "invoice_type", "invoice_id", "path", "line_no", "consignment_no", "origin", "dest_zone",
        "goods_description", "item_count", "weight", "cube", "excl_gst", "calculated",
        status.alias("status"),
        reasons((disagrees(billed, expected), RATE_REASON), (~F.col("tor_matched"), TOR_REASON),
                (~F.col("route_matched"), ROUTE_REASON), (~F.col("rate_matched"), CARD_REASON))
        .alias("description"))


def parcel_line_report(parcels: DataFrame, states: tuple[str, ...], invoice_id: int | None = None) -> DataFrame:
    billed, expected = F.col("amt_incl_tax"), F.col("calculated_amt_incl_tax")
    return (_one(parcels, invoice_id).filter(F.col("from_state").isin(*states)).select(
        "invoice_type", "invoice_id", "path", "row_no", F.col("from_state").alias("state_code"),
        "from_postal_code", "to_postal_code", "billed_weight", "amt_incl_tax", "calculated_amt_incl_tax",
        "amt_excl_tax", "calculated_amt_excl_tax",
        _status(billed, expected, F.col("route_matched"), F.col("article_id_matched")).alias("status"),
        reasons((disagrees(billed, expected), RATE_REASON), (~F.col("article_id_matched"), ARTICLE_REASON),
                (~F.col("rate_matched"), CARD_REASON)).alias("description")))


@dataclass(frozen=True)
class VarianceRule:
    """How one line kind feeds its invoice summary."""
    billed: Column
    expected: Column
    eligible: Column
    matched: Column
    counted: Column
    tor_ok: Column
    route_ok: Column | None
    tor_labels: tuple[str, str] = ("TOR Not found", "TOR FOUND")
    route_labels: tuple[str, str] = ("Not Matched ", "Matched")
    fixed_route: str | None = None


def sales_rule() -> VarianceRule:
    billed, expected = F.col("charge"), F.col("calculated")
    return VarianceRule(billed, expected, F.col("rate_matched"),
                        agrees(billed, expected) & F.col("route_matched") & F.col("rate_matched"),
                        F.lit(True), F.col("tor_matched"), F.col("route_matched"))


def consignment_rule() -> VarianceRule:
    billed = F.col("base_charges") + F.col("fuel_charges")
    expected = F.col("pallet_calculated") + F.col("carton_calculated")
    return VarianceRule(billed, expected, F.col("rate_matched"),
                        agrees(billed, expected) & F.col("route_matched") & F.col("tor_matched"),
                        F.lit(True), F.col("tor_matched"), F.col("route_matched"))


def linehaul_rule() -> VarianceRule:
    billed, expected = F.col("excl_gst"), F.col("calculated")
    eligible = F.col("rate_matched") & ~F.col("is_demurraged")
    return VarianceRule(billed, expected, eligible,
                        eligible & agrees(billed, expected) & F.col("route_matched") & F.col("tor_matched"),
                        eligible, F.col("tor_matched"), F.col("route_matched"))


def parcel_rule() -> VarianceRule:
    billed, expected = F.col("amt_incl_tax"), F.col("calculated_amt_incl_tax")
    both = agrees(billed, expected) & agrees(F.col("amt_excl_tax"), F.col("calculated_amt_excl_tax"))
    return VarianceRule(billed, expected, F.col("rate_matched"),
                        both & F.col("rate_matched") & F.col("article_id_matched"),
                        F.lit(True), F.col("article_id_matched"), None,
                        tor_labels=("Article ID Not found", "Article ID FOUND"),
                        fixed_route="Not Validated")


def variance_summary(register: DataFrame, lines: DataFrame, carrier: str, rule: VarianceRule,
                     invoice_id: int | None = None) -> DataFrame:
    """One summary row per registered invoice of ``carrier``.

    Over- and under-charges are the positive and negative gaps of eligible
    lines, summed separately and rounded after summing, with no tolerance.
    """
    gap = rule.billed - rule.expected
    aggs = [
        F.bool_or(~F.coalesce(rule.tor_ok, F.lit(False))).alias("_tor_missing"),
        F.count_if(rule.matched).alias("_matched"),
        F.count_if(rule.counted).alias("_counted"),
        F.sum(F.when(rule.eligible, rule.billed)).alias("_total"),
        F.sum(F.when(rule.eligible & (gap > 0), gap)).alias("_over"),
        F.sum(F.when(rule.eligible & (gap < 0), -gap)).alias("_under"),
    ]
    if rule.route_ok is not None:
        aggs.append(F.bool_or(~F.coalesce(rule.route_ok, F.lit(False))).alias("_route_missing"))
    per_path = lines.groupBy(F.col("path").alias("invoice_path")).agg(*aggs)
    invoices = register.filter(F.col("invoice_type") == carrier)
    if invoice_id is not None:
        invoices = invoices.filter(F.col("invoice_id") == invoice_id)
    tor_bad, tor_good = rule.tor_labels
    route_bad, route_good = rule.route_labels
    route = (F.lit(rule.fixed_route) if rule.fixed_route is not None else
             F.when(F.coalesce("_route_missing", F.lit(False)), F.lit(route_bad)).otherwise(F.lit(route_good)))
    zero = F.lit(0)
    return (invoices.select("invoice_type", "invoice_id", "invoice_path")
            .join(per_path, "invoice_path", "left")
            .select("invoice_type", "invoice_id", "invoice_path",
                    F.when(F.coalesce("_tor_missing", F.lit(False)), F.lit(tor_bad))
                    .otherwise(F.lit(tor_good)).alias("tor_status"),
                    route.alias("delivery_route"),
                    F.coalesce("_matched", zero).cast("bigint").alias("matched_line_items"),
                    F.coalesce("_counted", zero).cast("bigint").alias("total_line_items"),
                    money(F.coalesce("_total", zero)).alias("total_amount"),
                    money(F.coalesce("_over", zero)).alias("over_charged"),
                    money(F.coalesce("_under", zero)).alias("under_charged")))


def invoices_received(register: DataFrame, current: DataFrame, carrier: str | None = None) -> DataFrame:
    """Every registered invoice with carrier, total, upload date and current status."""
    out = register.drop("status").join(current.select("invoice_path", "status"), "invoice_path")
    if carrier is not None:
        out = out.filter(F.col("invoice_type") == carrier)
    return out.select("invoice_path", "vendor", "invoice_id", F.col("invoice_type").alias("supplier"),
                      "total", utc_date(F.col("uploaded_at"), out.sparkSession).alias("uploaded_date"),
                      "status")


def invoice_status_counts(current: DataFrame, carriers: tuple[str, ...], statuses: tuple[str, ...]) -> DataFrame:
    """Invoice counts per carrier and status, zeros included, plus a total per carrier."""
    spark = current.sparkSession
    grid = spark.createDataFrame([(c, s, i) for c in carriers for i, s in enumerate(statuses)],
                                 "invoice_type string, status string, _order int")
    counts = current.groupBy("invoice_type", "status").agg(F.count(F.lit(1)).alias("_n"))
    per_status = (grid.join(counts, ["invoice_type", "status"], "left")
                  .select("invoice_type", "status", F.coalesce("_n", F.lit(0)).cast("bigint").alias("invoice_count")))
    totals = (F.broadcast(spark.createDataFrame([(c,) for c in carriers], "invoice_type string"))
              .join(current.groupBy("invoice_type").agg(F.count(F.lit(1)).alias("_n")), "invoice_type", "left")
              .select("invoice_type", F.lit("Total invoices").alias("status"),
                      F.coalesce("_n", F.lit(0)).cast("bigint").alias("invoice_count")))
    return per_status.unionByName(totals)
