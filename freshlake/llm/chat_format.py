"""Training texts from logged conversations, without logs that others contain.

Chat logs often hold snapshots of one conversation as it grew: the same turns, each time with more at
the end. Every prefix of a conversation gets a rolling hash. A conversation whose whole hash is a
prefix of a longer one is dropped, and of equal ones that with the smallest id stays, so that only
maximal conversations are rendered.

A turn's hash covers its place in the conversation, and the hash of a prefix is the XOR of its turns'
hashes. So it can be put together from parts: the turns are sorted over all partitions, each
conversation's rows in one partition are a run, and runs are joined by their totals. Rendered texts
are cut every ``turns_per_text`` turns. No task holds a conversation whole, however long it is.

Turns are ordered by ``turn``, then role and text, nulls first. Repeated rows (equal in conversation,
turn, role and text) count once. Null roles and texts are rendered as empty, but differ from empty
ones in comparisons. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshlake.session import stored


TURNS_PER_TEXT = 500

_ORDER = ("turn", "role", "text")


def _turn_hash(seed: int) -> Column:
    """Hash of a turn and its place; nulls are marked, as hashing skips them."""
    return F.xxhash64(F.lit(seed), "place", F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def with_prefixes(conversations: DataFrame) -> DataFrame:
    """Each distinct turn with its ``place`` (from 1) and ``prefix``, which identifies the conversation
    up to there: the number of turns and two 64-bit hashes. ``chat`` holds the conversation's id."""
    turns = conversations.select(F.struct("conv_id").alias("chat"), *_ORDER).distinct()
    dealt = turns.repartitionByRange("chat", *_ORDER).withColumn("run", F.spark_partition_id())
    dealt = stored(dealt, "chat-turns")  # partitions, and so runs, are fixed from here on
    in_run, runs = Window.partitionBy("chat", "run").orderBy(*_ORDER), Window.partitionBy("chat").orderBy("run")
    earlier = runs.rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("chat", "run").agg(F.count("*").alias("n")).select("chat", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = dealt.join(before, ["chat", "run"]).withColumn("place", F.col("before") + F.row_number().over(in_run)).drop("before")
    placed = stored(placed.withColumns({"a": _turn_hash(1), "b": _turn_hash(2)}), "chat-places")
    totals = placed.groupBy("chat", "run").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    start = lambda c: F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0")
    so_far = Window.partitionBy("chat", "run").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rolled = lambda c: F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}0")).alias(c)
    joined = placed.join(totals.select("chat", "run", start("a"), start("b")), ["chat", "run"])
    return joined.select("chat", "role", "text", "place", F.struct(F.col("place").alias("n"), rolled("a"), rolled("b")).alias("prefix"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ``chat`` of every conversation that no other one contains as a prefix; of equal ones, the
    smallest. ``turns`` comes from ``with_prefixes``."""
    whole = turns.groupBy("chat").agg(F.max("prefix").alias("prefix"))
    whole = whole.groupBy("prefix").agg(F.min("chat").alias("chat"), F.count("*").alias("ended"))
    reached = turns.groupBy("prefix").agg(F.count("*").alias("reached"))
    # More conversations reach this prefix than end there: some go on.
    continued = reached.join(whole.select("prefix", "ended"), "prefix").where("reached > ended").select("prefix")
    return whole.join(continued, "prefix", "left_anti").select("chat")


def _rendered(role: Column, text: Column) -> Column:
    """One turn between markers. Markers inside a text are broken up, so that it can't pose as a turn."""
    plain = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|im_"), F.lit("< |im_"))
    return F.concat(F.lit("<|im_start|>"), plain(role), F.lit("\n"), plain(text), F.lit("<|im_end|>\n"))


def format_conversations(conversations: DataFrame, turns_per_text: int = TURNS_PER_TEXT) -> DataFrame:
    """Maximal conversations as training texts: ``conv_id``, ``part`` (from 0), ``n_turns`` and ``text``.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored.
    """
    turns = stored(with_prefixes(conversations), "chat-prefixes")
    kept = turns.join(maximal_conversations(turns), "chat", "left_semi")
    part = F.floor((F.col("place") - 1) / turns_per_text).cast("int")
    said = F.struct("place", _rendered(F.col("role"), F.col("text")).alias("text"))
    parts = kept.groupBy("chat", part.alias("part")).agg(F.sort_array(F.collect_list(said)).alias("said"))
    return parts.select("chat.conv_id", "part", F.size("said").alias("n_turns"), F.array_join("said.text", "").alias("text"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts of the whole ``conversations`` table."""
    return format_conversations(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
