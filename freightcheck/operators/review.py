"""Per-invoice review flags from audited lines.

A line needs review when it fails its carrier's rule; an invoice needs
review when any of its lines does. Each rule is a column expression, and the
flags are one map-side-combined aggregation per path over the union of all
audited lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightcheck.functions.cells import MONEY, TOLERANCE, agrees

def _gap_at_least_cent(a: Column, b: Column) -> Column:
    return F.coalesce(F.abs(a - b) >= F.lit(TOLERANCE).cast(MONEY), F.lit(False))


def sales_needs_review() -> Column:
    return (~F.col("rate_matched") | ~F.col("tor_matched")
            | ~agrees(F.col("charge"), F.col("calculated")))


def consignment_needs_review() -> Column:
    expected = F.round(F.col("pallet_calculated") + F.col("carton_calculated"), 2)
    billed = F.col("base_charges") + F.col("fuel_charges")
    return (~F.col("rate_matched") | ~F.col("tor_matched") | ~F.col("route_matched")
            | _gap_at_least_cent(expected, billed))


def linehaul_needs_review() -> Column:
    unreadable = F.coalesce(F.col("issue").isin("AMOUNT_UNREADABLE", "MEASURES_UNREADABLE"), F.lit(False))
    return (unreadable
            | (~F.col("rate_matched") & ~F.col("is_demurraged"))
            | ~F.col("tor_matched") | ~F.col("route_matched")
            | _gap_at_least_cent(F.col("calculated"), F.col("excl_gst")))


def parcel_needs_review() -> Column:
    no_area = F.coalesce(F.col("issue") == "POSTCODE_NO_AREA", F.lit(False))
    return (F.col("from_postal_code").isNull() | no_area | ~F.col("article_id_matched")
            | ~agrees(F.col("amt_incl_tax"), F.col("calculated_amt_incl_tax"))
            | ~agrees(F.col("amt_excl_tax"), F.col("calculated_amt_excl_tax")))


def review_flags(sales: DataFrame, consignments: DataFrame, linehaul: DataFrame,
                 parcels: DataFrame) -> DataFrame:
    """One row per audited path: flagged line count and whether review is needed.

    A cold-chain path counts its sales and consignment lines together.
    """
    def lines(df: DataFrame, rule: Column, pos: str) -> DataFrame:
        return df.select("path", "invoice_type", "invoice_id", F.col(pos).alias("_pos"),
                         F.coalesce(rule, F.lit(True)).alias("_flag"))
    every = (lines(sales, sales_needs_review(), "row_no")
             .unionByName(lines(consignments, consignment_needs_review(), "row_no"))
             .unionByName(lines(linehaul, linehaul_needs_review(), "line_no"))
             .unionByName(lines(parcels, parcel_needs_review(), "row_no")))
    return (every.groupBy("path")
            .agg(F.min("invoice_type").alias("invoice_type"),
                 F.min_by("invoice_id", "_pos").alias("invoice_id"),
                 F.count_if("_flag").alias("flagged_lines"))
            .select("path", "invoice_type", "invoice_id",
                    F.col("flagged_lines").cast("bigint").alias("flagged_lines"),
                    (F.col("flagged_lines") > 0).alias("needs_review")))
