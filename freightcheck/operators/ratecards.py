"""Long-form rate cards from decoded rate-card workbooks.

Rate cards are fixed-size reference sheets. Each loader turns a sheet grid
into a typed long table keyed by its sheet row (``card_row`` /
``area_row``), so consumers can apply first-row or unique-row policies
with ordinary aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightcheck.functions.cells import QTY, RATE, cell, integer, number
from freightcheck.sources.tables import sheet

STORE_CARD_PATH = "ratecards/coldchain_store_rates.xlsx"
LINEHAUL_CARD_PATH = "ratecards/linehaul_rates.xlsx"
PARCEL_CARD_PATH = "ratecards/parcel_rates_nsw.xlsx"
RATES_SHEET = "Rates"
AREA_SHEET = "NSW Area Definitions"
ZONE_SHEET = "NSW Zone Definitions"
PARCEL_RATES_SHEET = "NSW_Rates"


def store_rate_card(cards: DataFrame, path: str = STORE_CARD_PATH) -> DataFrame:
    """Store rows of the cold-chain card: state, zone, store name, pallet rate.

    The store name column is found by its ``STORE NAME`` header; zone is
    upper-cased but not trimmed.
    """
    rows = sheet(cards, RATES_SHEET, path)
    header = (rows.filter(F.col("row_no") == 0)
              .select("path", (F.array_position(F.col("cells"), F.lit("STORE NAME")) - 1)
                      .cast("int").alias("_name_at")))
    return (rows.filter(F.col("row_no") > 0).join(header, "path")
            .select(F.col("row_no").alias("card_row"),
                    cell(0).alias("state"),
                    F.upper(cell(2)).alias("zone"),
                    F.upper(F.get(F.col("cells"), F.col("_name_at"))).alias("store_name"),
                    number(cell(7), RATE).alias("pallet_rate")))


def linehaul_rate_card(cards: DataFrame, path: str = LINEHAUL_CARD_PATH) -> DataFrame:
    """One rate per receiver postcode and weight break.

    Rows 1 and 2 hold lower and upper break bounds. Of the columns where both
    are numbers, the first is skipped; the k-th remaining one is break k, and
    its rate in a data row (from row 4) sits in cell k + 3.
    """
    rows = sheet(cards, RATES_SHEET, path)
    bounds = rows.filter(F.col("row_no").isin(1, 2)).select(
        "path", "row_no", F.posexplode("cells").alias("col", "text"))
    # Break columns of one card: as many as the sheet is wide.
    breaks = (bounds.groupBy("path", "col")
              .agg(F.max(F.when(F.col("row_no") == 1, number("text", QTY))).alias("lo"),
                   F.max(F.when(F.col("row_no") == 2, number("text", QTY))).alias("hi"))
              .filter(F.col("lo").isNotNull() & F.col("hi").isNotNull())
              .withColumn("_k", F.row_number().over(Window.partitionBy("path").orderBy("col")) - 1)
              .filter(F.col("_k") >= 1)
              .select("path", F.col("_k").cast("int").alias("break_no"), "lo", "hi"))
    data = rows.filter(F.col("row_no") >= 4)
    return (data.join(F.broadcast(breaks), "path")
            .select(F.col("row_no").alias("card_row"),
                    integer(cell(2)).alias("postcode"),
                    "break_no", "lo", "hi",
                    number(F.get(F.col("cells"), F.col("break_no") + 3), RATE).alias("rate")))


def postcode_area_ranges(cards: DataFrame, path: str = PARCEL_CARD_PATH) -> DataFrame:
    """Inclusive postcode ranges of each parcel area, in sheet order.

    Cell 1 lists ``lo-hi`` pieces separated by commas; a lone postcode is a
    one-postcode range and pieces that are not numbers are dropped.
    """
    rows = sheet(cards, AREA_SHEET, path).filter(F.col("row_no") > 0)
    pieces = rows.select(F.col("row_no").alias("area_row"), cell(0).alias("area"),
                         F.posexplode(F.split(cell(1), ",")).alias("_i", "_piece"))
    bounds = F.split(F.regexp_replace("_piece", r"\s", ""), "-", 2)
    return (pieces
            .select("area_row", (F.col("_i") + 1).cast("int").alias("piece_no"), "area",
                    F.get(bounds, 0).try_cast("int").alias("lo"),
                    F.coalesce(F.get(bounds, 1), F.get(bounds, 0)).try_cast("int").alias("hi"))
            .filter(F.col("lo").isNotNull() & F.col("hi").isNotNull()))


def parcel_zone_matrix(cards: DataFrame, path: str = PARCEL_CARD_PATH) -> DataFrame:
    """State type and lodgement per (origin area, destination area).

    Columns of the sheet are origin areas (named in row 0), rows are
    destinations. Each cell is split at its first comma, untrimmed.
    """
    rows = sheet(cards, ZONE_SHEET, path)
    origins = (rows.filter(F.col("row_no") == 0)
               .select(F.posexplode("cells").alias("col", "origin_area"))
               .filter(F.col("col") >= 1))
    cells = (rows.filter(F.col("row_no") > 0)
             .select("row_no", cell(0).alias("dest_area"),
                     F.posexplode("cells").alias("col", "text"))
             .filter((F.col("col") >= 1) & F.col("text").isNotNull()))
    comma = F.instr(F.col("text"), ",")
    # Origin columns of one sheet: as many as the sheet is wide.
    zoned = (cells.join(F.broadcast(origins), "col")
             .select("origin_area", "dest_area", "row_no", "col",
                     F.when(comma > 0, F.expr("substring(text, 1, instr(text, ',') - 1)"))
                     .otherwise(F.col("text")).alias("state_type"),
                     F.when(comma > 0, F.expr("substring(text, instr(text, ',') + 1)")).alias("lodgement")))
    return (zoned.groupBy("origin_area", "dest_area")
            .agg(F.min_by(F.struct("state_type", "lodgement"), F.struct("row_no", "col")).alias("z"))
            .select("origin_area", "dest_area", "z.state_type", "z.lodgement"))


def parcel_rate_rows(cards: DataFrame, path: str = PARCEL_CARD_PATH) -> DataFrame:
    """Parcel tier rates per (state type, lodgement, origin area, tax basis).

    Key columns are found by header; tiers are cells 2-5, base cell 6 and
    the per-kg rate cell 8. The first sheet row of a key wins.
    """
    rows = sheet(cards, PARCEL_RATES_SHEET, path)
    names = {"state_type": "STATE TYPE", "lodgement": "LDGEMENT", "origin_area": "RATE",
             "gst_inclusive": "GST_INCLUSIVE"}
    header = rows.filter(F.col("row_no") == 0).select(
        "path", *[(F.array_position(F.col("cells"), F.lit(h)) - 1).cast("int").alias(f"_at_{n}")
                  for n, h in names.items()])
    typed = (rows.filter(F.col("row_no") > 0).join(header, "path")
             .select("row_no",
                     F.get(F.col("cells"), F.col("_at_state_type")).alias("state_type"),
                     F.get(F.col("cells"), F.col("_at_lodgement")).alias("lodgement"),
                     F.get(F.col("cells"), F.col("_at_origin_area")).alias("origin_area"),
                     integer(F.get(F.col("cells"), F.col("_at_gst_inclusive"))).alias("gst_inclusive"),
                     F.struct(number(cell(2), RATE).alias("tier_0_5"),
                              number(cell(3), RATE).alias("tier_1"),
                              number(cell(4), RATE).alias("tier_3"),
                              number(cell(5), RATE).alias("tier_5"),
                              number(cell(6), RATE).alias("base"),
                              number(cell(8), RATE).alias("per_kg")).alias("r")))
    return (typed.groupBy("state_type", "lodgement", "origin_area", "gst_inclusive")
            .agg(F.min_by("r", "row_no").alias("r"))
            .select("state_type", "lodgement", "origin_area", "gst_inclusive", "r.*"))
