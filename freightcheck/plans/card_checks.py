"""Whether the rate cards and the fuel schedule still agree with what carriers bill."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightcheck.operators.pricing import FUEL_SCHEDULE, fuel_percent, postcode_areas, store_card_hits

#: The median lies between these shares of the values; their own error is ten times smaller.
NEAR_HALF, ACCURACY = (0.499, 0.501), 10_000


def exact_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` for each ``key``: ``key, n, median``; for an even number the mean of the middle two.

    Approximate percentiles first tell a narrow range that holds the middle.
    Values below it are only counted, so few values of a key are put in order.
    """
    rows = rows.select(F.col(key).alias("k"), F.col(value).alias("v"))
    near = rows.groupBy(F.col("k").alias("of")).agg(
        F.count("v").alias("n"), F.percentile_approx("v", list(NEAR_HALF), ACCURACY).alias("near"))
    joined = rows.join(near, F.col("k") == F.col("of")).where(F.col("v") <= F.col("near")[1])
    # All values below the range count as one, which comes first.
    counts = (joined.groupBy("k", "n", F.when(F.col("v") >= F.col("near")[0], F.col("v")).alias("v"))
              .agg(F.count("*").alias("times")))
    upto = F.sum("times").over(Window.partitionBy("k").orderBy(F.col("v").asc_nulls_first()))
    lower = F.min(F.when(F.col("upto") >= F.ceil(F.col("n") / 2), F.col("v")))
    upper = F.min(F.when(F.col("upto") >= F.floor(F.col("n") / 2) + 1, F.col("v")))
    return (counts.withColumn("upto", upto).groupBy("k", "n").agg(((lower + upper) / 2).alias("median"))
            .select(F.col("k").alias(key), "n", "median"))


def fuel_surcharge_check(rated: DataFrame, schedule: dict[int, str] = FUEL_SCHEDULE) -> DataFrame:
    """Median factor between billed amount and price before surcharge for each month, next to that of the schedule.

    ``rated`` are linehaul lines with the break that fits. Lines without a
    price, demurrage and lines of undated invoices are left out.
    """
    base = (F.col("_break.rate") * F.col("_kg")).cast("double")
    lines = (rated.where("rate_matched AND invoice_date IS NOT NULL").withColumn("base", base).where("base <> 0")
             .select(F.trunc("invoice_date", "month").alias("month"),
                     (F.col("excl_gst").cast("double") / F.col("base")).alias("factor")))
    percent = fuel_percent(F.month("month"), schedule)
    return exact_median(lines, "month", "factor").select(
        "month", F.col("n").alias("line_count"), F.col("median").alias("billed_factor"),
        (1 + percent / 100).cast("double").alias("scheduled_factor"))


def zone_card_coverage(consignments: DataFrame, linehaul: DataFrame, parcels: DataFrame, store_card: DataFrame,
                       linehaul_card: DataFrame, area_ranges: DataFrame, zones: DataFrame, rates: DataFrame) -> DataFrame:
    """Stores, postcodes and pairs of areas that lines show but the rate cards lack, with how many lines show them.

    Lines are first added up to their distinct items, and only these are looked
    up. A pair of areas is complete if it has a zone, and the zone has a rate
    with tax and one without.
    """
    def items(lines: DataFrame, item: Column) -> DataFrame:
        return (lines.select("path", item.alias("item")).where("item IS NOT NULL").groupBy("item", "path")
                .agg(F.count("*").alias("n")).groupBy("item").agg(F.sum("n").alias("line_count"),
                                                                  F.count("*").alias("invoice_count")))

    def missing(carrier: str, kind: str, found: DataFrame) -> DataFrame:
        return found.select(F.lit(carrier).alias("carrier"), F.lit(kind).alias("kind"),
                            F.col("item").cast("string").alias("item"), "line_count", "invoice_count")

    suburb = F.trim(F.upper("suburb"))
    suburbs = items(consignments, F.when(suburb != "", suburb))
    known = store_card_hits(suburbs.select(F.col("item").alias("s")), store_card).where("hits > 0")
    stores = suburbs.join(known.select(F.col("s").alias("item")), "item", "left_anti")

    carded = linehaul_card.select(F.col("postcode").alias("item"))
    reached = items(linehaul.where("NOT is_demurrage"), F.col("dest_postal_code")).join(carded, "item", "left_anti")

    areas = postcode_areas(area_ranges)
    ends = parcels.select("path", F.explode(F.array_distinct(F.array("from_postal_code", "to_postal_code"))).alias("postcode"))
    outside = items(ends, F.col("postcode")).join(areas.select(F.col("postcode").alias("item")), "item", "left_anti")

    origin = areas.select(F.col("postcode").alias("from_postal_code"), F.col("area").alias("origin_area"))
    dest = areas.select(F.col("postcode").alias("to_postal_code"), F.col("area").alias("dest_area"))
    between = parcels.join(origin, "from_postal_code").join(dest, "to_postal_code")
    pair = F.concat("origin_area", F.lit(" > "), "dest_area")
    complete = (zones.join(rates.where("gst_inclusive IN (0, 1)"), ["state_type", "lodgement", "origin_area"])
                .groupBy("origin_area", "dest_area").agg(F.count_distinct("gst_inclusive").alias("bases")).where("bases = 2"))
    pairs = items(between, pair).join(complete.select(pair.alias("item")), "item", "left_anti")
    return functools.reduce(DataFrame.unionByName, [
        missing("COLDCHAIN", "STORE", stores), missing("LINEHAUL", "POSTCODE", reached),
        missing("PARCEL", "POSTCODE", outside), missing("PARCEL", "AREA_PAIR", pairs)])
