"""Prices that carriers really bill: next to the rate cards, and where the cards have none."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightcheck.functions.cells import MONEY, disagrees
from freightcheck.operators.pricing import postcode_areas, with_card_store, with_weight_break
from freightcheck.plans.card_checks import exact_median

#: Issues of consignments whose suburb doesn't mean exactly one store of the card.
NO_STORE = ("STORE_NOT_ON_CARD", "STORE_AMBIGUOUS")


def rate_card_drift(consignments: DataFrame, linehaul: DataFrame, parcels: DataFrame, store_card: DataFrame,
                    linehaul_card: DataFrame, area_ranges: DataFrame, zones: DataFrame) -> DataFrame:
    """For each rate-card entry, how many lines it priced, how many were billed otherwise, and the usual factor between both.

    An entry is a store, a postcode with weight break, or a parcel zone with its
    origin area. A factor away from 1 over many lines tells an outdated entry
    from single billing errors. Takes lines that count in the money totals of
    their invoice and have a price above 0.
    """
    def priced(lines: DataFrame, carrier: str, entry: Column, billed: Column, expected: Column) -> DataFrame:
        return (lines.where("rate_matched").select(F.struct(F.lit(carrier).alias("carrier"), entry.alias("entry")).alias("of"),
                                                   billed.cast(MONEY).alias("billed"), expected.cast(MONEY).alias("expected"))
                .where("billed IS NOT NULL AND expected > 0"))

    areas = postcode_areas(area_ranges)
    origin = areas.select(F.col("postcode").alias("from_postal_code"), F.col("area").alias("origin_area"))
    dest = areas.select(F.col("postcode").alias("to_postal_code"), F.col("area").alias("dest_area"))
    zoned = (parcels.join(origin, "from_postal_code").join(dest, "to_postal_code")
             .join(zones, ["origin_area", "dest_area"]))
    weighed = with_weight_break(linehaul.where("NOT is_demurraged"), linehaul_card)
    lines = functools.reduce(DataFrame.unionByName, [
        priced(with_card_store(consignments, store_card), "COLDCHAIN", F.col("card_store"),
               F.col("base_charges") + F.col("fuel_charges"), F.col("pallet_calculated") + F.col("carton_calculated")),
        priced(weighed, "LINEHAUL", F.concat_ws("/", "dest_postal_code", "break_no"), F.col("excl_gst"), F.col("calculated")),
        priced(zoned, "PARCEL", F.concat_ws(",", "state_type", "lodgement", "origin_area"), F.col("amt_incl_tax"),
               F.col("calculated_amt_incl_tax"))])
    lines = lines.withColumn("factor", F.col("billed").cast("double") / F.col("expected").cast("double"))
    off = lines.groupBy("of").agg(F.count_if(disagrees(F.col("billed"), F.col("expected"))).alias("off_count"))
    return exact_median(lines, "of", "factor").join(off, "of").select(
        "of.carrier", "of.entry", F.col("n").alias("line_count"), "off_count", F.col("median").alias("billed_factor"))


def unpriced_line_estimates(consignments: DataFrame, linehaul: DataFrame, parcels: DataFrame,
                            linehaul_card: DataFrame) -> DataFrame:
    """A fair price for billed lines that no rate card prices: the median of what comparable priced lines bill.

    Comparable are consignments with the same counts, linehaul lines in the same
    weight break (by their price per kilogram), and parcels of the same weight,
    rounded up. Estimate and excess are NULL where there is no such line.
    Demurrage and lines without a readable amount are left out.
    """
    def lines(df: DataFrame, kind: str, line_no: str, billed: Column, priced: Column, alike: Column,
              size: Column = F.lit(1.0)) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "path", F.col(line_no).cast("int").alias("line_no"),
                         billed.cast(MONEY).alias("billed"), F.coalesce(priced, F.lit(False)).alias("priced"),
                         F.concat(F.lit(f"{kind} "), alike).alias("alike"),
                         size.cast("double").alias("size")).where("billed IS NOT NULL")

    def counted(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("-"))

    weighed = with_weight_break(linehaul.where("NOT is_demurraged"), linehaul_card)
    heavy = F.col("kg") > 0
    every = functools.reduce(DataFrame.unionByName, [
        lines(consignments, "CONSIGNMENT", "row_no", F.col("base_charges") + F.col("fuel_charges"),
              ~F.coalesce(F.col("issue").isin(*NO_STORE), F.lit(False)),
              F.concat(counted("carton_count"), F.lit(" "), counted("pallet_count"))),
        lines(weighed, "LINEHAUL", "line_no", F.col("excl_gst"), F.col("rate_matched") & heavy,
              F.when(heavy, F.col("break_no").cast("string")), F.col("kg")),
        lines(parcels, "PARCEL", "row_no", F.col("amt_incl_tax"),
              F.col("rate_matched") & (F.col("calculated_amt_incl_tax") > 0), F.ceil("billed_weight").cast("string"))])
    usual = exact_median(every.where("priced").withColumn("price", F.col("billed").cast("double") / F.col("size")), "alike", "price")
    estimate = F.col("median") * F.col("size")
    return every.where("NOT priced").join(usual, "alike", "left").select(
        "kind", "path", "line_no", "billed", F.coalesce("n", F.lit(0)).alias("comparable_lines"),
        estimate.alias("estimate"), (F.col("billed").cast("double") - estimate).alias("excess"))
