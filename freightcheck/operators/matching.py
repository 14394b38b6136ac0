"""Matching invoice lines to the retailer's own records.

Transfer orders grow with volume, so lines meet them in a shuffled equi-join
on the order number after the orders are reduced to numbers exported exactly
once. Depots and stores are small reference sheets, reduced to one row per
code before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def transfer_order_lookup(orders: DataFrame, depots: DataFrame, stores: DataFrame) -> DataFrame:
    """Order numbers exported exactly once, with depot state and store state and name.

    Numbers on two or more rows are left out. With several depot or store
    rows per code the smallest value of each column is taken. ``known``
    holds when both the depot and the store exist.

    Every join with the result is a shuffled one: compressed files look small
    enough to send around, but their rows aren't.
    """
    once = (orders.groupBy("tor_no")
            .agg(F.count(F.lit(1)).alias("_rows"), F.min("from_code").alias("from_code"),
                 F.min("to_code").alias("to_code"))
            .filter(F.col("_rows") == 1).drop("_rows"))
    depot = depots.groupBy("dc_no").agg(F.min("state").alias("source"), F.lit(True).alias("_depot"))
    store = stores.groupBy("store_no").agg(F.min(F.upper("state")).alias("dest_state"),
                                           F.min(F.upper("store_name")).alias("store_name"),
                                           F.lit(True).alias("_store"))
    return (once.join(depot, once.from_code == depot.dc_no, "left")
            .join(store, once.to_code == store.store_no, "left")
            .select("tor_no", "from_code", "to_code", "source", "dest_state", "store_name",
                    (F.coalesce("_depot", F.lit(False)) & F.coalesce("_store", F.lit(False))).alias("known"))
            .hint("merge"))


def match_orders(lines: DataFrame, key: Column, lookup: DataFrame, route_text: Column,
                 eligible: Column | None = None) -> DataFrame:
    """Add tor_found, tor_matched, tor_source, tor_dest, store_name and route_matched.

    A line matches when its key is a known, once-exported order number;
    unmatched lines get '' for both states. The route matches when the
    upper-cased ``route_text`` contains the order's store name. Lines where
    ``eligible`` is false are not matched at all.
    """
    lk = lookup.select(F.col("tor_no").alias("_tor"), F.col("source").alias("_source"),
                       F.col("dest_state").alias("_dest"), F.col("store_name").alias("_store"),
                       F.col("known").alias("_known"))
    keyed = lines.withColumn("_key", F.when(eligible, key) if eligible is not None else key)
    joined = keyed.join(lk, F.col("_key") == F.col("_tor"), "left")
    matched = F.coalesce(F.col("_known"), F.lit(False))
    return (joined
            .withColumn("tor_found", F.col("_tor").isNotNull())
            .withColumn("tor_matched", matched)
            .withColumn("tor_source", F.when(matched, F.col("_source")).otherwise(F.lit("")))
            .withColumn("tor_dest", F.when(matched, F.col("_dest")).otherwise(F.lit("")))
            .withColumn("store_name", F.when(matched, F.col("_store")))
            .withColumn("route_matched",
                        matched & F.coalesce(F.upper(route_text).contains(F.col("_store")), F.lit(False)))
            .drop("_key", "_tor", "_source", "_dest", "_store", "_known"))


def unique_articles(report: DataFrame) -> DataFrame:
    """Article ids listed exactly once in the order reports, with their postcode."""
    return (report.filter(F.col("awb").isNotNull())
            .groupBy("awb")
            .agg(F.count(F.lit(1)).alias("_rows"), F.min("destination_postcode").alias("destination_postcode"))
            .filter(F.col("_rows") == 1).drop("_rows"))
