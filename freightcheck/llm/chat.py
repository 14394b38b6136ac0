"""Render logged conversations as training text, each once and in its longest form.

A log often holds snapshots of a conversation as it grew. A rolling hash of the
turns identifies every beginning of a conversation; one whose whole hash is such
a beginning of a longer conversation is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightcheck.llm.storage import stored

#: Turns that are hashed and rendered together; a longer conversation gives several rows.
BLOCK = 1024


def maximal(turns: DataFrame) -> DataFrame:
    """The turns of conversations that no longer one begins with, numbered from 0 as ``place``.

    Reads ``conv_id, turn, role, text``. Turns are in ascending order of
    ``turn``, then role and text, nulls first; repeated rows count once. Of
    equal conversations that with the smallest ``conv_id`` stays. Null roles and
    texts are equal to each other and differ from empty ones. Turns without
    ``conv_id`` are one conversation.
    """
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    # Places in two steps, so a very long conversation isn't sorted in one
    # task: turns are dealt into runs of turn numbers, then numbered inside.
    rows = rows.withColumn("run", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1 << 40)))
    inside = Window.partitionBy("conv_id", "run").orderBy("turn", "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "run").agg(F.count("*").alias("n"))
    before = sizes.select(F.col("conv_id").alias("c"), F.col("run").alias("r"),
                          F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = rows.withColumn("nth", F.row_number().over(inside) - 1).join(
        before, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("run") == F.col("r")))
    # The hash of a beginning combines those of its turns at their places; two
    # independent ones make 128 bits.
    placed = stored(placed.select("conv_id", "turn", "role", "text", "run", (F.col("nth") + F.col("before")).alias("place"))
                    .withColumns({name: _part(seed) for name, seed in (("h1", 1), ("h2", 2))}), "turns")

    sums = placed.groupBy("conv_id", "run").agg(F.bit_xor("h1").alias("s1"), F.bit_xor("h2").alias("s2"))
    base = sums.select(F.col("conv_id").alias("c"), F.col("run").alias("r"),
                       *[F.coalesce(F.bit_xor(s).over(earlier), F.lit(0)).alias(b) for s, b in (("s1", "b1"), ("s2", "b2"))])
    upto = Window.partitionBy("conv_id", "run").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    begins = (placed.select("conv_id", "run", "place", F.bit_xor("h1").over(upto).alias("p1"),
                            F.bit_xor("h2").over(upto).alias("p2"))
              .join(base, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("run") == F.col("r")))
              .select("conv_id", "place", F.expr("p1 ^ b1").alias("k1"), F.expr("p2 ^ b2").alias("k2")))
    begins = stored(begins, "beginnings")
    last = begins.groupBy("conv_id").agg(F.max("place").alias("last"))
    ends = last.select(F.col("conv_id").alias("c"), "last")
    marked = begins.join(ends, F.col("conv_id").eqNullSafe(F.col("c")))
    whole = (marked.where("place = last").groupBy("place", "k1", "k2").agg(F.min("conv_id").alias("conv_id")))
    longer = marked.where("place < last").select("place", "k1", "k2").distinct()
    kept = whole.join(longer, ["place", "k1", "k2"], "left_anti").select(F.col("conv_id").alias("c"))
    return placed.join(kept, F.col("conv_id").eqNullSafe(F.col("c")), "left_semi").select(
        "conv_id", "place", "role", "text")


def _part(seed: int):
    """Hash of a turn at its place; beginnings combine those of their turns."""
    null = [F.col(c).isNull() for c in ("role", "text")]
    return F.xxhash64(F.lit(seed), "place", "role", "text", *null)


def render(turns: DataFrame) -> DataFrame:
    """Text of each conversation in ChatML, in rows of at most 1024 turns.

    Returns ``conv_id, part, n_turns, text``; the parts of a conversation,
    numbered from 0, follow each other without anything in between. A null role
    is rendered as ``unknown`` and a null text as an empty one. Marks of the
    format inside a text are broken up, so that a turn can't forge another one.
    """
    safe = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")
    line = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), safe, F.lit("<|im_end|>\n"))
    return (turns.withColumn("part", F.floor(F.col("place") / BLOCK).cast("int")).groupBy("conv_id", "part")
            .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
            .select("conv_id", "part", "n_turns", F.array_join("lines.line", "").alias("text")))
