"""Freight still to be billed at the end of a month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightcheck.functions.cells import money
from freightcheck.plans.insights import unbilled_transfer_orders


def freight_accrual(orders: DataFrame, lookup: DataFrame, keyed: DataFrame) -> DataFrame:
    """Open orders of each lane and month, at the mean cost of the lane's billed orders.

    An order is billed if a matched line refers to it, and open if no line does;
    what lines billed for it is its cost. A lane is a pair of depot state and
    store state, either of which may be NULL. Amounts are NULL for a lane
    without a billed order; months are NULL where the shipment date is unreadable.
    """
    known = lookup.where("known").select("tor_no", "source", "dest_state")
    costs = (keyed.where("tor_matched").groupBy(F.col("order_key").alias("tor_no"))
             .agg(F.coalesce(F.sum("billed"), F.lit(0)).alias("cost")))
    lanes = (known.join(costs, "tor_no").groupBy(F.col("source").alias("s"), F.col("dest_state").alias("d"))
             .agg(F.count("*").alias("billed_orders"), F.sum("cost").cast("decimal(24,4)").alias("cost")))
    opened = (known.join(unbilled_transfer_orders(orders, keyed), "tor_no")
              .groupBy("source", "dest_state", F.trunc("first_shipment_date", "month").cast("date").alias("month"))
              .agg(F.count("*").alias("open_orders")))
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("dest_state").eqNullSafe(F.col("d"))
    n = F.col("billed_orders").cast("decimal(12,0)")
    return opened.join(lanes.hint("merge"), same, "left").select(
        "source", "dest_state", "month", "open_orders", F.coalesce("billed_orders", F.lit(0)).alias("billed_orders"),
        money(F.col("cost") / n).alias("mean_cost"),
        money(F.col("open_orders").cast("decimal(10,0)") * F.col("cost") / n).alias("accrual"))
