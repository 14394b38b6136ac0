"""Ordered scans within a document that never put a whole document in one task.

Workbook sheets and OCR tables carry meaning in row order: a charge row
belongs to the record above it, and lines are numbered down the document.
A window over a whole document would sort that document in a single task,
and one consolidated statement can hold a large share of all rows. These
scans work in two levels instead: a window over a bounded block of rows,
and a small window over one summary row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per block for sheets, whose row numbers are dense.
SHEET_BLOCK = 4096


def fill_forward(df: DataFrame, keys: list[str], block: str, order: list[str],
                 value: str, out: str) -> DataFrame:
    """Add ``out``: the latest non-NULL ``value`` at or before each row.

    Rows are ordered by ``block`` then ``order`` within ``keys``. ``block``
    must be a column that groups rows into bounded, ordered runs (a page, or
    a row number divided by a block size).
    """
    inner = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    with_inner = df.withColumn("_in_block", F.last(value, ignorenulls=True).over(inner))
    order_struct = F.struct(*[F.col(c) for c in order])
    # One summary row per block, holding the block's last value (or NULL).
    summary = (df.groupBy(*keys, block)
               .agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order_struct))
                    .alias("_block_last")))
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, block,
                           F.last("_block_last", ignorenulls=True).over(before).alias("_prev"))
    return (with_inner.join(carry, on=[*keys, block], how="inner")
            .withColumn(out, F.coalesce("_in_block", "_prev"))
            .drop("_in_block", "_prev"))


def number_rows(df: DataFrame, keys: list[str], block: str, order: list[str],
                out: str, total: str | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``keys``.

    Rows are ordered by ``block`` then ``order``. Counts per block are
    summed over earlier blocks to give each block its offset. With ``total``
    the number of rows of the key is added too.
    """
    inner = Window.partitionBy(*keys, block).orderBy(*order)
    numbered = df.withColumn("_pos", F.row_number().over(inner))
    counts = df.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = counts.select(*keys, block,
                            F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
                            *([F.sum("_n").over(whole).alias(total)] if total else []))
    return (numbered.join(offsets, on=[*keys, block], how="inner")
            .withColumn(out, (F.col("_offset") + F.col("_pos")).cast("int"))
            .drop("_pos", "_offset"))
