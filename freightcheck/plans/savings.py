"""What other ways of sending the same goods would have cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightcheck.functions.cells import MONEY, money
from freightcheck.operators.pricing import CARTON_TARIFF, carton_price, with_card_store


def carrier_switch_savings(linehaul: DataFrame, lookup: DataFrame, store_card: DataFrame) -> DataFrame:
    """Agreed linehaul cost of each store's pallets, next to their price with the cold-chain carrier.

    Counts priced lines with a known order and at least one item. The other
    price is NULL if the store card doesn't have the store's name exactly once.
    """
    by_order = (linehaul.where("rate_matched AND tor_matched AND NOT is_demurraged AND item_count > 0 AND calculated IS NOT NULL")
                .groupBy(F.replace("consignment_no", F.lit("PB"), F.lit("")).alias("tor_no"))
                .agg(F.count("*").alias("n"), F.sum("item_count").alias("pallets"), F.sum("calculated").alias("cost")))
    by_store = (by_order.join(lookup.select("tor_no", "to_code", "store_name"), "tor_no")
                .groupBy(F.col("to_code").alias("store_no"), "store_name")
                .agg(F.sum("n").alias("line_count"), F.sum("pallets").cast(MONEY).alias("pallets"),
                     money(F.sum("cost")).alias("linehaul_cost")))
    rates = (store_card.groupBy("store_name").agg(F.count("*").alias("rows"), F.min("pallet_rate").alias("pallet_rate"))
             .where("rows = 1").drop("rows"))
    return (by_store.join(rates, "store_name", "left")
            .withColumn("coldchain_cost", money(F.col("pallets") * F.col("pallet_rate")))
            .select("store_no", "store_name", "line_count", "pallets", "linehaul_cost", "coldchain_cost",
                    (F.col("linehaul_cost") - F.col("coldchain_cost")).cast(MONEY).alias("saving")))


def carton_consolidation_savings(consignments: DataFrame, store_card: DataFrame,
                                 tariff: dict[str, tuple[int, int]] = CARTON_TARIFF) -> DataFrame:
    """Carton cost saved if the consignments that a store got on one day had been sent as one.

    Each consignment pays at least its zone's minimum, even without cartons.
    Days with one consignment give no row; zones without a carton tariff don't count.
    """
    lines = consignments.where(F.col("zone").isin(*tariff)).where("delivery_date IS NOT NULL AND carton_count IS NOT NULL")
    days = (with_card_store(lines, store_card).groupBy(F.col("card_store").alias("store_name"), "delivery_date", "zone")
            .agg(F.count("*").alias("consignments"), F.sum("carton_count").cast(MONEY).alias("cartons"),
                 F.sum("carton_calculated").cast(MONEY).alias("separate_cost"))
            .where("consignments > 1")
            .withColumn("combined_cost", carton_price(F.col("zone"), F.col("cartons"), tariff)))
    return days.select("store_name", "delivery_date", "consignments", "cartons", "separate_cost", "combined_cost",
                       (F.col("separate_cost") - F.col("combined_cost")).cast(MONEY).alias("saving"))
