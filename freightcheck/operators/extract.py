"""Typed invoice lines and headers from decoded workbook rows.

Input is ``sheet_rows(path, sheet, sheet_no, row_no, cells)``: one row per
sheet row of each workbook, cells as text padded to the sheet width. Every
operator handles all workbooks at once. Per-document facts (the header row,
the last row, the header columns) are computed with aggregations, which
combine map-side, and joined back by path; no operator sorts a whole
document in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightcheck.functions.cells import (MONEY, QTY, cell, date_any, first_digits, integer, last_cell,
                                          number)
from freightcheck.functions.scan import SHEET_BLOCK, fill_forward
from freightcheck.sources.tables import sheet

COVER = "Cover"
SALE_ORDERS = "Sale Orders"
CONSIGNMENTS = "Consignments and Manifests"
PARCEL_DETAIL = "Invoice Detail"
ORDER_REPORT = "Order Report"

# Date layouts found in cold-chain sales sheets.
SALES_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")

# Upper-cased first-cell fragments that mark manifest banners and trailer rows
# of the consignment sheet.
CONSIGNMENT_SKIP_MARKERS = ("MANIFEST ", "AUTO", "TOTAL", "FUEL", "BASE")
# A first cell that is part of one of these words marks a charge row.
CHARGE_ROW_WORDS = ("RATES", "MISC")

# Parcel invoice columns the audit reads, by upper-cased header text, with the
# output column each becomes.
PARCEL_COLUMNS = {
    "customer": "CUSTOMER",
    "region": "REGION",
    "from_state": "FROM STATE",
    "to_state": "TO STATE",
    "from_postal_code": "FROM POSTAL CODE",
    "to_postal_code": "TO POSTAL CODE",
    "amt_incl_tax": "AMOUNT INCL TAX",
    "amt_excl_tax": "AMOUNT EXCL TAX",
    "consignment_id": "CONSIGNMENT ID",
    "article_id": "ARTICLE ID",
    "billing_date": "BILLING DATE",
    "billed_weight": "BILLED WEIGHT",
    "invoice_id": "INVOICE NO",
}


def cold_chain_header(rows: DataFrame) -> DataFrame:
    """Invoice number and stated total of each cold-chain workbook.

    One row per path with a ``Cover`` sheet. The number is the first digit
    run of the first cover line (cell 1) mentioning ``Invoice``; the total
    is the charge of the last ``Sale Orders`` row, so it covers sales lines
    only. A single aggregation over both sheets, no join.
    """
    both = rows.filter(F.col("sheet").isin(COVER, SALE_ORDERS))
    is_cover = F.col("sheet") == COVER
    is_sale = F.col("sheet") == SALE_ORDERS
    invoice_line = is_cover & F.coalesce(cell(1).contains("Invoice"), F.lit(False))
    agg = both.groupBy("path").agg(
        F.max(is_cover.cast("int")).alias("_has_cover"),
        F.min_by(cell(1), F.when(invoice_line, F.col("row_no"))).alias("_invoice_text"),
        F.max_by(cell(5), F.when(is_sale, F.col("row_no"))).alias("_total_text"),
    )
    return (agg.filter(F.col("_has_cover") == 1)
            .select("path",
                    first_digits("_invoice_text").alias("invoice_id"),
                    number("_total_text", MONEY).alias("total")))


def sales_lines(rows: DataFrame) -> DataFrame:
    """Typed sales lines of every cold-chain workbook.

    Row 0 is a banner, row 1 the header and the path's last row the total;
    every other row is a line, blank ones included.
    """
    sales = sheet(rows, SALE_ORDERS)
    last = sales.groupBy("path").agg(F.max("row_no").alias("_last_row"))
    return (sales.join(last, "path")
            .filter((F.col("row_no") >= 2) & (F.col("row_no") < F.col("_last_row")))
            .select("path", "row_no",
                    date_any(cell(0), *SALES_DATE_FORMATS).alias("date_added"),
                    cell(1).alias("sale_id"),
                    cell(2).alias("reference"),
                    cell(3).alias("delivery_name"),
                    cell(4).alias("charge_description"),
                    number(cell(5), MONEY).alias("charge")))


def consignment_lines(rows: DataFrame) -> DataFrame:
    """Consignment records with the charges of their last charge row.

    Banners, repeated headers, trailers and blank rows are dropped. A first
    cell that is part of ``RATES`` or ``MISC`` marks a charge row for the
    record above it; the last such row before the next record wins. Charge
    rows ahead of any record are dropped.
    """
    c0 = F.upper(cell(0))
    skip = F.lit(False)
    for marker in CONSIGNMENT_SKIP_MARKERS:
        skip = skip | c0.contains(marker)
    blank_row = F.forall("cells", lambda x: x.isNull() | (F.trim(x) == ""))
    is_charge = F.lit(False)
    for word in CHARGE_ROW_WORDS:
        is_charge = is_charge | F.lit(word).contains(c0)
    kept = (sheet(rows, CONSIGNMENTS)
            .filter(F.col("row_no") != 0)
            .filter(~blank_row)
            .withColumn("c0", c0)
            .filter(F.col("c0").isNotNull() & (F.col("c0") != "REFERENCE")
                    & ~F.coalesce(skip, F.lit(False)))
            .withColumn("is_charge", is_charge)
            .withColumn("_block", F.floor(F.col("row_no") / SHEET_BLOCK))
            .withColumn("_record_row", F.when(~F.col("is_charge"), F.col("row_no"))))
    owned = fill_forward(kept, ["path"], "_block", ["row_no"], "_record_row", "owner_row")
    records = owned.filter(~F.col("is_charge")).select(
        "path", "row_no",
        F.col("c0").alias("reference"),
        cell(1).alias("customer_name"),
        cell(2).alias("suburb"),
        F.try_to_date(cell(3), "yyyy-MM-dd").alias("delivery_date"),
        number(cell(4), QTY).alias("carton_count"),
        number(cell(5), QTY).alias("pallet_count"))
    charges = (owned.filter(F.col("is_charge") & F.col("owner_row").isNotNull())
               .groupBy("path", "owner_row")
               .agg(F.max_by(F.struct(cell(2).alias("charge_description"),
                                      number(last_cell(2), MONEY).alias("base_charges"),
                                      number(last_cell(1), MONEY).alias("fuel_charges")),
                             F.col("row_no")).alias("c"))
               .select("path", F.col("owner_row").alias("row_no"), "c.*"))
    return (records.join(charges, ["path", "row_no"], "left")
            .select("path", "row_no", "reference", "customer_name", "suburb", "delivery_date",
                    "carton_count", "pallet_count",
                    F.coalesce("charge_description", F.lit("")).alias("charge_description"),
                    F.coalesce("base_charges", F.lit(0).cast(MONEY)).alias("base_charges"),
                    F.coalesce("fuel_charges", F.lit(0).cast(MONEY)).alias("fuel_charges")))


def header_positions(header_rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """1-based position of each wanted header text in a header row (0 if absent)."""
    upper_cells = F.transform("cells", lambda x: F.upper(x))
    return header_rows.select(
        "path", *[F.array_position(upper_cells, F.lit(h)).cast("int").alias(f"_pos_{name}")
                  for name, h in columns.items()])


def by_position(name: str) -> Column:
    return F.get(F.col("cells"), F.col(f"_pos_{name}") - 1)


def parcel_lines(rows: DataFrame, state: str = "NSW") -> DataFrame:
    """Typed parcel lines inside ``state`` with a positive billed weight.

    Columns are located by header name in row 0 of each workbook. One
    statement may hold a large share of all lines, so its rows are dealt out in
    blocks, each of which gets a copy of the columns' places.
    """
    detail = sheet(rows, PARCEL_DETAIL)
    positions = header_positions(detail.filter(F.col("row_no") == 0), PARCEL_COLUMNS)
    filled = detail.filter(F.col("row_no") != 0).withColumn("_block", F.floor(F.col("row_no") / SHEET_BLOCK))
    lines = filled.join(filled.select("path", "_block").distinct().join(positions, "path"), ["path", "_block"])
    weight = number(by_position("billed_weight"), QTY)
    # The test comes before rounding, so a very small weight keeps its line.
    some = number(by_position("billed_weight"), "decimal(38,18)") > 0
    typed = lines.where(some).select(
        "path", "row_no",
        by_position("customer").alias("customer"),
        by_position("region").alias("region"),
        by_position("from_state").alias("from_state"),
        by_position("to_state").alias("to_state"),
        integer(by_position("from_postal_code")).alias("from_postal_code"),
        integer(by_position("to_postal_code")).alias("to_postal_code"),
        number(by_position("amt_incl_tax"), MONEY).alias("amt_incl_tax"),
        number(by_position("amt_excl_tax"), MONEY).alias("amt_excl_tax"),
        by_position("consignment_id").alias("consignment_id"),
        by_position("article_id").alias("article_id"),
        F.try_to_date(by_position("billing_date"), "yyyy-MM-dd").alias("billing_date"),
        weight.alias("billed_weight"),
        integer(by_position("invoice_id"), "bigint").alias("invoice_id"))
    return typed.filter((F.col("from_state") == state) & (F.col("to_state") == state))


def parcel_header(lines: DataFrame) -> DataFrame:
    """Invoice number (of the first kept line) and total of kept lines per workbook.

    One statement may hold a large share of all lines. Dealing its lines out by
    row first lets adaptive execution split the join that gave them, and each
    task adds up its own part.
    """
    dealt = lines.select("path", "row_no", "invoice_id", "amt_incl_tax").repartition("path", "row_no")
    return dealt.groupBy("path").agg(
        F.min_by("invoice_id", "row_no").alias("invoice_id"),
        F.sum("amt_incl_tax").cast(MONEY).alias("total"))


def order_report(rows: DataFrame) -> DataFrame:
    """Data rows of every parcel order report, below its ``Order Number`` header."""
    report = sheet(rows, ORDER_REPORT)
    header = (report.filter(cell(0) == "Order Number")
              .groupBy("path").agg(F.min("row_no").alias("_header_row")))
    return (report.join(header, "path")
            .filter(F.col("row_no") > F.col("_header_row"))
            .select("path", "row_no",
                    cell(0).alias("order_number"),
                    cell(1).alias("awb"),
                    integer(cell(2)).alias("destination_postcode")))


__all__ = ["cold_chain_header", "sales_lines", "consignment_lines", "parcel_lines",
           "parcel_header", "order_report"]
