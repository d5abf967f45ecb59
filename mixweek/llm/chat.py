"""Turn logged conversations into training texts, without the snapshots that longer logs repeat.

A chat that is logged after every reply leaves many copies of its beginning. A
rolling hash over the turns identifies every beginning of every conversation;
a conversation that equals a beginning of a longer one is left out, and of
equal conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Turn numbers that one part spans. Longer conversations are hashed and rendered part by part,
#: so that none has to fit into one task or row.
PART_TURNS = 1024


def _clean(turns: DataFrame, part_turns: int) -> DataFrame:
    """Named columns only, nulls settled: an unknown role, an empty text, and unnumbered turns at the end."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit((1 << 62) - 1))
    return turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", turn.alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.floor(turn / part_turns).alias("part"))


def beginnings(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Each conversation's beginnings: conv_id, its number of turns so far, their hash, and whether it is the whole.

    Only hashes are shuffled. Turns that repeat a row exactly count once.
    """
    # Two hashes of 64 bits each make different beginnings meet practically never.
    content = [F.xxhash64(F.lit(seed), "role", "text").alias(f"content{seed}") for seed in (1, 2)]
    rows = _clean(turns, part_turns).select("conv_id", "part", "turn", *content).distinct()
    within = Window.partitionBy("conv_id", "part").orderBy("turn", "content1", "content2")
    counts = rows.groupBy("conv_id", "part").count()
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("conv_id", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"),
                            F.sum("count").over(Window.partitionBy("conv_id")).alias("n_turns"))
    placed = (rows.withColumn("number", F.row_number().over(within)).join(offsets, ["conv_id", "part"])
              .withColumn("place", F.col("offset") + F.col("number")))
    # Hashes that include the place can be combined in any order, so parts combine like turns.
    signs = {f"sign{k}": F.xxhash64("place", f"content{k}") for k in (1, 2)}
    placed = placed.withColumns(signs)
    parts = placed.groupBy("conv_id", "part").agg(*(F.bit_xor(s).alias(f"part_{s}") for s in signs))
    earlier = parts.select("conv_id", "part", *(
        F.coalesce(F.bit_xor(f"part_{s}").over(before), F.lit(0)).alias(f"earlier_{s}") for s in signs))
    rolling = within.rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(earlier, ["conv_id", "part"]).select(
        "conv_id", F.col("place").alias("turns"), (F.col("place") == F.col("n_turns")).alias("whole"),
        *(F.bit_xor(s).over(rolling).bitwiseXOR(F.col(f"earlier_{s}")).alias(s) for s in signs))


def maximal_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The ids of conversations that no longer one begins with, one for each content."""
    found = beginnings(turns, part_turns)
    key = ["turns", "sign1", "sign2"]
    shorter = found.where(~F.col("whole")).select(*key).distinct()
    return (found.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
            .join(shorter, key, "left_anti").select("conv_id"))


def render(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Conversations as text in the ChatML layout: conv_id, part, n_turns and text.

    Parts number from 0 and follow each other; nearly all conversations have one.
    Null roles read ``unknown`` and null texts are empty.
    """
    line = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n"))
    lines = F.array_sort(F.collect_set(F.struct("turn", "role", "text", line.alias("line"))))
    return (_clean(turns, part_turns).groupBy("conv_id", "part").agg(lines.alias("lines"))
            .select("conv_id", F.row_number().over(Window.partitionBy("conv_id").orderBy("part")).alias("part"),
                    F.size("lines").alias("n_turns"), F.array_join("lines.line", "").alias("text"))
            .withColumn("part", F.col("part") - 1))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation, rendered for training."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return render(turns.join(maximal_conversations(turns), "conv_id", "left_semi"))
