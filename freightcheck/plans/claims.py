"""Claims against the carriers: lines billed above their agreed price, or billed again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightcheck.functions.cells import MONEY, TOLERANCE
from freightcheck.plans.context import AuditPlan
from freightcheck.plans.insights import credit_lines
from freightcheck.plans.line_store import registered_lines

AGAIN, OVERCHARGED = "BILLED AGAIN", "OVERCHARGED"
#: A charge text with such an amount is priced wrongly, as its comma parts two numbers.
SPLIT_AMOUNT = "[0-9],[0-9]"


def carrier_claims(lines: DataFrame, left_out: DataFrame) -> DataFrame:
    """The amount to reclaim for each line, with the reason; lines without a claim give no row.

    ``lines`` are audited lines with ``eligible`` and the ``uploaded_at`` of
    their invoice, ``left_out`` the ``kind, path, line_no`` of lines whose
    amounts can't be relied on. A line is billed again if an earlier one of its
    kind has its order key: all of it is claimed. Otherwise its overcharge is.

    The earliest line of an order is an aggregate, so no task has to sort the
    lines of an order, however many there are.
    """
    candidates = (lines.where("eligible AND billed > 0 AND expected > 0").join(left_out, ["kind", "path", "line_no"], "left_anti")
                  .withColumn("place", F.struct("uploaded_at", "path", "line_no")))
    first = (candidates.where("order_key <> ''").groupBy(F.col("kind").alias("k"), F.col("order_key").alias("o"))
             .agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1"))
    joined = candidates.join(first, (F.col("kind") == F.col("k")) & (F.col("order_key") == F.col("o")), "left")
    gap = F.col("billed") - F.col("expected")
    reason = (F.when(F.col("place") > F.col("first"), AGAIN)
              .when(gap > F.lit(TOLERANCE).cast(MONEY), OVERCHARGED))
    return (joined.withColumn("reason", reason).where("reason IS NOT NULL")
            .select("kind", "path", "line_no", "invoice_type", "invoice_id", "order_key", "reason", "billed", "expected",
                    F.when(F.col("reason") == AGAIN, F.col("billed")).otherwise(gap).cast(MONEY).alias("claim")))


def claims_of(plan: AuditPlan) -> DataFrame:
    """Claims over all registered invoices, without credits and sales texts whose amounts are misread."""
    credits = credit_lines(plan.linehaul_lines, plan.linehaul_headers)
    misread = plan.sales.where(F.col("charge_description").rlike(SPLIT_AMOUNT))
    left_out = (credits.select(F.lit("LINEHAUL").alias("kind"), "path", "line_no")
                .unionByName(misread.select(F.lit("SALES").alias("kind"), "path", F.col("row_no").alias("line_no"))))
    return carrier_claims(registered_lines(plan), left_out)


def store_claims(claims: DataFrame, target: str) -> None:
    """Write the claims under ``target``, a folder for each carrier; claims of an earlier run are replaced."""
    claims.write.mode("overwrite").partitionBy("invoice_type").parquet(target)
