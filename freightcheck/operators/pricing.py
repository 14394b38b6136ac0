"""Re-pricing of invoice lines against rate cards.

Rate cards are fixed-size reference tables, so lookups against them are
joins with the card on the small side. Substring lookups are reduced first to
the distinct suburbs of the lines, which are few, then joined back to the lines
on equality; postcode ranges are written out as one row per postcode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightcheck.functions.cells import MONEY

# Carton tariff of the cold-chain carrier: zone -> (minimum, cap). Up to 6
# cartons cost the minimum, then 3 per carton up to 21, the cap up to 30,
# then 3 per carton above 30. Other zones cost 0.
CARTON_TARIFF = {"ZONE 1": (45, 90), "ZONE 2": (55, 100), "ZONE 3": (65, 110)}
CARTON_STEP = 3

# Linehaul fuel surcharge in percent by invoice month (March to June); other
# months have none.
FUEL_SCHEDULE = {3: "6.42", 4: "10.62", 5: "8.61", 6: "13.59"}

# Chargeable kilograms per tonne of dead weight and per cubic metre.
DEAD_WEIGHT_KG = 1000
CUBIC_KG = 250


def price_charge_text(text: Column) -> Column:
    """Price a sales charge text written as (quantity, price, subtotal) triples.

    Numbers are digit runs with an optional '.digits' part. The result sums
    quantity x price over triples from the left, a final pair counting,
    unrounded. A lone trailing number makes the text unpriceable: price 0,
    ``rate_matched`` false. If a number or the sum is too large, the price is
    NULL and ``rate_matched`` false, so the line goes to review. Returns struct(calculated, rate_matched, numbers).
    """
    nums = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\d+(\.\d+)?"), F.lit(0)),
                       lambda s: s.try_cast("decimal(20,6)"))
    n = F.size(nums)
    products = F.transform(
        nums, lambda x, i: F.when((i % 3 == 0) & (i + 1 < n), F.try_multiply(x, F.get(nums, i + 1))).otherwise(
            F.lit(0)))
    total = F.aggregate(products, F.lit(0).cast("decimal(38,12)"),
                        lambda acc, p: F.try_add(acc, p).cast("decimal(38,12)")).try_cast(MONEY)
    priced = n % 3 != 1
    return F.struct(F.when(priced, total).otherwise(F.lit(0).cast(MONEY)).alias("calculated"),
                    (priced & total.isNotNull()).alias("rate_matched"), n.alias("numbers"))


def carton_price(zone: Column, cartons: Column, tariff: dict[str, tuple[int, int]] = CARTON_TARIFF,
                 step: int = CARTON_STEP) -> Column:
    """Carton charge for ``cartons`` in ``zone`` under the zoned tariff."""
    n = cartons
    out = None
    for name, (low, cap) in tariff.items():
        low_c, cap_c = F.lit(low).cast(MONEY), F.lit(cap).cast(MONEY)
        price = (F.when(n <= 6, low_c)
                 .when(n <= 21, low_c + F.lit(step) * (n - 6))
                 .when(n <= 30, cap_c)
                 .otherwise(cap_c + F.lit(step) * (n - 30)))
        price = F.when(n.isNull(), F.lit(None).cast(MONEY)).otherwise(price)
        out = (F.when(zone == name, price) if out is None else out.when(zone == name, price))
    return out.otherwise(F.lit(0)).cast(MONEY)


def store_card_hits(suburbs: DataFrame, card: DataFrame) -> DataFrame:
    """Card rows whose store name contains each distinct suburb key.

    ``suburbs`` has one column ``s``. The card is fixed and small, so each
    distinct suburb is tested against it once; lines are joined back to the
    result by equality. Returns (s, hits, zone, store_name, pallet_rate), the
    last three from the single hit when there is exactly one.
    """
    pairs = suburbs.join(F.broadcast(card.select("card_row", "zone", "store_name", "pallet_rate")),
                         F.col("store_name").contains(F.col("s")), "left")
    return pairs.groupBy("s").agg(
        F.count("card_row").alias("hits"),
        F.min_by(F.struct("zone", "store_name", "pallet_rate"), "card_row").alias("_one")) \
        .select("s", "hits", "_one.zone", "_one.store_name", "_one.pallet_rate")


def with_card_store(lines: DataFrame, card: DataFrame) -> DataFrame:
    """Lines whose suburb hits exactly one row of the card, with that row's ``card_store``; others are left out."""
    keyed = lines.withColumn("_s", F.coalesce(F.upper("suburb"), F.lit("")))
    hits = store_card_hits(keyed.select(F.col("_s").alias("s")).distinct(), card).where("hits = 1")
    return keyed.join(hits.select(F.col("s").alias("_s"), F.col("store_name").alias("card_store")), "_s").drop("_s")


def fuel_percent(month: Column, schedule: dict[int, str] = FUEL_SCHEDULE) -> Column:
    out = None
    for m, pct in schedule.items():
        out = F.when(month == m, F.lit(pct).cast("decimal(6,2)")) if out is None else \
            out.when(month == m, F.lit(pct).cast("decimal(6,2)"))
    return F.coalesce(out.otherwise(F.lit(0).cast("decimal(6,2)")), F.lit(0).cast("decimal(6,2)"))


def chargeable_kg(weight: Column, cube: Column) -> Column:
    return F.greatest(weight * F.lit(DEAD_WEIGHT_KG), cube * F.lit(CUBIC_KG))


def linehaul_card_by_postcode(card: DataFrame) -> DataFrame:
    """Postcodes listed on exactly one card row, with that row's breaks."""
    return (card.filter(F.col("postcode").isNotNull())
            .groupBy("postcode")
            .agg(F.count_distinct("card_row").alias("_rows"),
                 F.collect_list(F.struct("break_no", "lo", "hi", "rate")).alias("breaks"))
            .filter(F.col("_rows") == 1)
            .drop("_rows"))


def pick_break(breaks: Column, kg: Column) -> Column:
    """The break with the highest number whose bounds hold ``kg``, or NULL."""
    fitting = F.filter(breaks, lambda b: (b["lo"] <= kg) & (kg <= b["hi"]))
    return F.when(F.size(fitting) > 0, F.array_max(fitting))


def with_weight_break(lines: DataFrame, card: DataFrame) -> DataFrame:
    """Adds the chargeable ``kg`` of linehaul lines and the ``break_no`` that holds it, whether or not the card has their postcode.

    Both are NULL if a measure is unreadable. All postcodes share the bounds of
    the breaks, so each distinct weight is tested against these few once.
    """
    kg = F.when(F.col("weight").isNotNull() & F.col("cube").isNotNull(), chargeable_kg(F.col("weight"), F.col("cube")))
    weighed = lines.withColumn("kg", kg)
    bounds = F.broadcast(card.select("break_no", "lo", "hi").distinct())
    breaks = (weighed.select(F.col("kg").alias("_kg")).where("_kg IS NOT NULL").distinct()
              .join(bounds, F.col("_kg").between(F.col("lo"), F.col("hi"))).groupBy("_kg").agg(F.max("break_no").alias("break_no")))
    return weighed.join(breaks, F.col("kg") == F.col("_kg"), "left").drop("_kg")


def postcode_areas(ranges: DataFrame) -> DataFrame:
    """Area of each postcode on the card: that of the lowest area row whose range holds it.

    Postcodes have four digits, so the result has at most 10,000 rows.
    """
    return (ranges.where("lo <= hi")
            .select("area_row", "area", F.explode(F.sequence("lo", "hi")).alias("postcode"))
            .groupBy("postcode")
            .agg(F.min_by("area", "area_row").alias("area")))


def parcel_price(weight: Column, rates: Column) -> Column:
    """Tiered parcel price for ``ceil(weight)`` kg under one rate row."""
    w = F.ceil(weight)
    return (F.when(w <= 0.5, rates["tier_0_5"])
            .when(w <= 1, rates["tier_1"])
            .when(w <= 3, rates["tier_3"])
            .when(w <= 5, rates["tier_5"])
            .otherwise(rates["base"] + w * rates["per_kg"])).cast(MONEY)
