"""Why billed lines found no transfer order, and which order they most likely mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_form(number: Column) -> Column:
    """ASCII letters and digits of an order number, in upper case; NULL if there are none."""
    form = F.upper(F.regexp_replace(number, "[^0-9A-Za-z]", ""))
    return F.when(form != "", form)


def order_match_repair(keyed: DataFrame, orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """The cause and a suggested order number for each line of ``keyed`` that matched no order.

    ``lookup`` has the orders that lines can match. The causes, first one first:
    ``BLANK`` (no letter or digit), ``NOT CHECKED`` (the order can be matched,
    but the line's figures were unreadable), ``UNKNOWN PLACE`` (the depot or the
    store of the order is unknown), ``REPEATED`` (the order was exported more
    than once), ``SPELLING`` (another number has the same letters and digits)
    and ``MISSING``. If several numbers are spelt alike, none is suggested.
    """
    numbers = (orders.where("tor_no IS NOT NULL").select("tor_no").distinct()
               .join(lookup.select("tor_no", "known"), "tor_no", "left"))
    exact = numbers.select(F.col("tor_no").alias("exact_no"), F.coalesce("known", F.lit(False)).alias("exact_known"),
                           F.when(F.col("known"), "NOT CHECKED").when(~F.col("known"), "UNKNOWN PLACE")
                           .otherwise("REPEATED").alias("exact_cause"))
    alike = (numbers.withColumn("form", plain_form(F.col("tor_no"))).where("form IS NOT NULL").groupBy("form")
             .agg(F.count("*").alias("n"), F.min("tor_no").alias("alike_no"),
                  F.coalesce(F.bool_or("known"), F.lit(False)).alias("alike_known")))
    lines = keyed.where("NOT tor_matched").withColumn("own", plain_form(F.col("order_key")))
    found = (lines.join(exact, (F.col("order_key") == F.col("exact_no")) & F.col("own").isNotNull(), "left")
             .join(alike, F.when(F.col("exact_no").isNull(), F.col("own")) == F.col("form"), "left"))
    one = F.col("n") == 1
    return found.select(
        "kind", "path", F.col("line_no").cast("int").alias("line_no"), "order_key",
        F.when(F.col("own").isNull(), "BLANK").when(F.col("exact_no").isNotNull(), F.col("exact_cause"))
        .when(F.col("form").isNotNull(), "SPELLING").otherwise("MISSING").alias("cause"),
        F.coalesce("exact_no", F.when(one, F.col("alike_no"))).alias("suggested_tor_no"),
        F.coalesce("exact_known", F.when(one, F.col("alike_known")), F.lit(False)).alias("would_match"))
