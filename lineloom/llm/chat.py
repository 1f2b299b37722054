"""Rendering logged conversations as training text, without their earlier snapshots.

A chat log often stores a conversation anew after every turn, so most entries are beginnings
of longer ones. Each turn gets a hash of everything up to it. A conversation whose complete
hash turns up in the middle of another is a snapshot and goes; of equal conversations the one
with the smallest id stays. What remains is rendered turn by turn.

Only built-in DataFrame functions run, and no step needs all turns of a conversation in one
place: long conversations are hashed and rendered in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineloom.sources.tables import read_table

#: Range of turn numbers that is hashed together, and most turns in one rendered text.
PART_TURNS, TEXT_TURNS = 128, 1024

#: How a turn begins and ends in the rendered text.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def clean_turns(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Turns as ``conv_id, turn, role, text, part``, exact repeats removed.

    Rows without a conversation id are left out. A NULL turn number comes before all others,
    a NULL role is ``unknown`` and a NULL text is empty. Other columns are not read.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    return (
        conversations.where("conv_id is not null")
        .select(
            "conv_id",
            turn.alias("turn"),
            F.coalesce("role", F.lit("unknown")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
            F.floor(turn / part_turns).alias("part"),
        )
        .distinct()
    )


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """For each turn number of a conversation, the hash ``(a, b, n)`` of all turns up to it.

    The hash of some turns is the exclusive-or of theirs, which cover number, role and text,
    so it can be summed up within parts first and then over the parts.
    """
    hashed = turns.select(
        "conv_id", "part", "turn", *(F.xxhash64(F.lit(k), "turn", "role", "text").alias(k) for k in ("a", "b"))
    )
    # Different rows with one turn number count together.
    by_turn = hashed.groupBy("conv_id", "part", "turn").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count("*").alias("n"))
    sums = lambda window: (F.bit_xor("a").over(window), F.bit_xor("b").over(window), F.sum("n").over(window))
    names = ("a", "b", "n")
    within = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    rolling = by_turn.select("conv_id", "part", "turn", *(s.alias(n) for s, n in zip(sums(within), names)))
    parts = by_turn.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("n").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("conv_id", "part", *(F.coalesce(s, F.lit(0)).alias(f"{n}_before") for s, n in zip(sums(earlier), names)))
    last = Window.partitionBy("conv_id").orderBy(F.desc("part"))
    before = before.withColumn("is_last_part", F.row_number().over(last) == 1)
    in_part = Window.partitionBy("conv_id", "part").orderBy(F.desc("turn"))
    return (
        rolling.withColumn("ends_part", F.row_number().over(in_part) == 1)
        .join(before, ["conv_id", "part"])
        .select(
            "conv_id",
            F.col("a").bitwiseXOR(F.col("a_before")).alias("a"),
            F.col("b").bitwiseXOR(F.col("b_before")).alias("b"),
            (F.col("n") + F.col("n_before")).alias("n"),
            (F.col("ends_part") & F.col("is_last_part")).alias("complete"),
        )
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that neither begin a longer one nor repeat one with a smaller id."""
    hashes = prefix_hashes(turns)
    whole = hashes.where("complete").groupBy("a", "b", "n").agg(F.min("conv_id").alias("conv_id"))
    begun = hashes.where("not complete").select("a", "b", "n").distinct()
    return whole.join(begun, ["a", "b", "n"], "left_anti").select("conv_id")


def render(turns: DataFrame, most_turns: int = TEXT_TURNS) -> DataFrame:
    """One text per conversation: its turns in order, each between its markers.

    Only a conversation of more than ``most_turns`` turns comes in several rows, so that none has to
    fit in memory whole; ``part`` counts them from 0 and ``n_parts`` is their number. How turns
    are numbered makes no difference. A marker that occurs inside a text is broken up, so no text
    can open or close a turn. An empty table gives no rows.
    """
    counts = turns.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select(
        "conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("total")
    )
    place = F.col("before") + F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")) - 1
    text = F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "< |$1| >")
    line = F.concat(F.lit(TURN_START), F.col("role"), F.lit("\n"), text, F.lit(TURN_END + "\n"))
    placed = turns.join(places, ["conv_id", "part"]).select("conv_id", "total", F.struct(place.alias("place"), line.alias("line")).alias("turn"))
    return (
        placed.groupBy("conv_id", F.floor(F.col("turn.place") / most_turns).alias("part"))
        .agg(
            F.ceil(F.max("total") / most_turns).alias("n_parts"),
            F.count("*").alias("n_turns"),
            F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["line"]), "").alias("rendered"),
        )
    )


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal conversation of the log as training text."""
    turns = clean_turns(read_table(spark, tables_dir, "conversations"))
    return render(turns.join(maximal_conversations(turns), "conv_id", "left_semi"))
