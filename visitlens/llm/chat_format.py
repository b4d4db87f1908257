"""Rendering logged conversations as chat text, each only in its longest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Turns of a conversation that are hashed or rendered together.
PART_TURNS = 256


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, prefix_a, prefix_b, is_last): hashes of all that a conversation holds up to each turn.

    A turn's two hashes cover its number, role and text; a prefix has the sums.  Sums are carried
    over parts of ``PART_TURNS`` turns, so that no task sorts a whole very long conversation."""
    part = F.floor(F.col("turn") / PART_TURNS)
    one = (turns.dropDuplicates(["conv_id", "turn", "role", "text"])
           .groupBy("conv_id", "turn")
           .agg(*(F.sum(F.xxhash64(F.lit(seed), "turn", "role", "text", F.col("role").isNull()).cast("decimal(38,0)")).alias(name)
                  for seed, name in ((1, "a"), (2, "b"))))
           .withColumn("part", part))
    totals = one.groupBy("conv_id", "part").agg(F.sum("a").alias("part_a"), F.sum("b").alias("part_b"), F.max("turn").alias("part_last"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    all_parts = Window.partitionBy("conv_id")
    zero = F.lit(0).cast("decimal(38,0)")
    totals = totals.select("conv_id", "part", F.coalesce(F.sum("part_a").over(earlier), zero).alias("before_a"),
                           F.coalesce(F.sum("part_b").over(earlier), zero).alias("before_b"),
                           F.max("part_last").over(all_parts).alias("last_turn"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn")
    sums = one.select("conv_id", "part", "turn", F.sum("a").over(so_far).alias("a"), F.sum("b").over(so_far).alias("b"))
    return sums.join(totals, ["conv_id", "part"]).select(
        "conv_id", "turn", (F.col("a") + F.col("before_a")).alias("prefix_a"), (F.col("b") + F.col("before_b")).alias("prefix_b"),
        (F.col("turn") == F.col("last_turn")).alias("is_last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conv_id of each conversation that is no prefix of a longer one; of equal ones, the smallest conv_id."""
    hashes = prefix_hashes(turns)
    ends = hashes.where("is_last").groupBy("prefix_a", "prefix_b").agg(F.min("conv_id").alias("conv_id"))
    inner = hashes.where("not is_last").select("prefix_a", "prefix_b").distinct()
    return ends.join(inner, ["prefix_a", "prefix_b"], "left_anti").select("conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Chat text of the maximal conversations: (conv_id, part, first_turn, n_turns, text).

    Logs often hold the same conversation after each exchange; only the longest stays.  Each turn
    reads ``<|role|>``, a line break, its text and a line break.  A conversation of more than
    ``PART_TURNS`` turn numbers is given in parts, to be joined in order.  Exact copies of a turn
    count once; other turns with one number stand in order of role and text.  A null role reads
    ``unknown``, a null text is empty; rows without conv_id or turn belong to no conversation."""
    known = turns.where("conv_id is not null and turn is not null").select("conv_id", "turn", "role", "text")
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n"))
    rows = known.dropDuplicates().join(maximal_conversations(known), "conv_id", "left_semi")
    return (rows.groupBy("conv_id", F.floor(F.col("turn") / PART_TURNS).alias("part"))
            .agg(F.min("turn").alias("first_turn"), F.count("*").alias("n_turns"),
                 F.array_sort(F.collect_list(F.struct("turn", "role", "text", line.alias("line")))).alias("lines"))
            .select("conv_id", "part", "first_turn", "n_turns", F.array_join("lines.line", "").alias("text")))


def chat_training_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat text of all logged conversations, without snapshots that longer ones contain."""
    return render_conversations(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
