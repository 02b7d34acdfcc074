"""Mixing sources to target weights by a low-discrepancy schedule of equal-sized blocks.

The documents of a source are shuffled by a seeded hash and laid end to end, and that line of words
is cut into blocks of equal size. Slots of the mix are numbered; slot i stands at the fractional
part of i times the golden ratio, and the source whose share of [0, 1) holds that point fills it.
Such points spread evenly, so every stretch of the mix, not only the whole, follows the weights. The
k-th slot of a source takes the k-th block of its line, starting over at its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.llm.stages import stored
from velomart.sources.tables import read_table

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 2048
WEIGHT_CYCLE = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEAT = 2
MIN_BLOCKS = 500
SLOTS_PER_PART = 1 << 16
# Cells of [0, 1) by which slots find their source.
CELLS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than 0x20 and 0x09-0x0D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sources: DataFrame, total_share: float = TOTAL_SHARE, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight).

    All targets add up to ``total_share`` of all sizes and are in proportion to the weights, but none
    exceeds ``max_repeat`` times its source's size; what is cut off goes to the others by weight.
    With sources ordered by size per weight, those that reach their limit are a prefix of that order,
    so the fair share of the rest follows from running sums instead of repeated passes.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(total_share)
    budget = total - F.coalesce(F.sum("source_size").over(order), F.lit(0)) * F.lit(max_repeat)
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0))
    level = sources.withColumn("level", budget / weight_left)
    limit = F.col("source_size") * F.lit(max_repeat)
    level = level.withColumn("free", F.when(F.col("level") * F.col("weight") <= limit, F.col("level")))
    # The first source that stays below its limit sets the words per unit of weight of all that follow.
    level = level.withColumn("level", F.max("free").over(everything))
    return level.withColumn("target", F.least(F.coalesce(F.col("level") * F.col("weight"), limit), limit).cast("double")).drop(
        "level", "free"
    )


def running_total(df: DataFrame, group: str, part: str, order: list[str], value: Column, out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over the rows before each row of its group.

    ``part`` numbers consecutive stretches of a group's order. Stretches are summed on their own and
    then shifted by the totals before them, so no task holds a whole group.
    """
    valued = df.withColumn("_value", value)
    totals = valued.groupBy(group, part).agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(group, part, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = valued.withColumn("_inside", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return inside.join(shifts, [group, part]).withColumn(out, F.col("_shift") + F.col("_inside")).drop(
        "_value", "_shift", "_inside"
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHT_CYCLE,
    block_words: int = BLOCK_WORDS,
    seed: int = 11,
) -> DataFrame:
    """One row per input row: ``id``, ``source``, ``size`` in words, ``source_size``, ``target`` of its
    source and ``taken``, the words of it that the mix takes, repeats counted.

    Sources in code point order, null last, get ``weights`` in turn. Nothing is taken from texts without
    words. No row is taken more than ``MAX_REPEAT`` times. An empty table gives an empty result, other
    columns are ignored, and rows that repeat an id are mixed on their own.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    sized = stored(sized.withColumn("row", F.monotonically_increasing_id()), "mixing")

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = target_sizes(sources.withColumn("weight", F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int"))))
    # Blocks of a source are equal. Their number gives every source fine enough steps to meet its target.
    blocks = F.greatest(F.ceil(F.col("source_size") / block_words), F.least(F.lit(MIN_BLOCKS), "source_size"), F.lit(1))
    sources = sources.withColumn("blocks", blocks)
    sources = sources.withColumn("slots", F.col("target") * F.col("blocks") / F.greatest("source_size", F.lit(1)))
    all_slots = F.sum("slots").over(Window.partitionBy())
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    sources = sources.withColumn("all_slots", all_slots)
    sources = sources.withColumn("low", F.coalesce(F.sum("slots").over(running), F.lit(0.0)) / F.greatest("all_slots", F.lit(1)))
    sources = sources.withColumn("high", F.lead("low", 1, 1.0).over(Window.orderBy("rank")))
    sources = stored(sources, "mixing")

    known = sources.select("source", "rank", "source_size", "target", "blocks")
    placed = sized.join(known, sized.source.eqNullSafe(known.source)).drop(known.source)
    placed = placed.withColumn("order", F.xxhash64("id", "size", F.lit(seed)))
    placed = placed.withColumn("part", F.shiftrightunsigned("order", 52))  # 4,096 ranges of the hash
    placed = placed.withColumn("order", F.shiftleft("order", 12))
    placed = stored(running_total(placed, "rank", "part", ["order", "id", "row"], F.col("size"), "begin"), "mixing")

    count = int(sources.agg(F.ceil(F.max("all_slots"))).first()[0] or 0)
    times = slot_schedule(spark, sources, count).groupBy("rank", "block").agg(F.count("*").alias("times"))
    taken = block_pieces(placed).join(times, ["rank", "block"])
    taken = taken.groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return placed.join(taken, "row", "left").select(
        "id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def slot_schedule(spark: SparkSession, sources: DataFrame, count: int) -> DataFrame:
    """The first ``count`` slots of the mix as (``slot``, ``rank`` of the source, ``block``).

    ``sources`` has (rank, slots, blocks, low, high), where [low, high) is the source's share of [0, 1).
    """
    slots = spark.range(count).select(F.col("id").alias("slot"), ((F.col("id") * F.lit(GOLDEN)) % 1).alias("point"))
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))
    shares = sources.where("slots > 0").select("rank", "blocks", "low", "high", F.explode(cells).alias("cell"))
    filled = slots.withColumn("cell", F.floor(F.col("point") * CELLS)).join(shares, "cell").where("point >= low and point < high")
    filled = filled.withColumn("part", F.floor(F.col("slot") / SLOTS_PER_PART))
    filled = running_total(filled, "rank", "part", ["slot"], F.lit(1), "nth")
    filled = filled.where(F.col("nth") < F.col("blocks") * MAX_REPEAT)
    return filled.select("slot", "rank", (F.col("nth") % F.col("blocks")).alias("block"))


def block_pieces(placed: DataFrame) -> DataFrame:
    """Cut documents, placed at word ``begin`` of their source, at the edges of its blocks:
    (``row``, ``rank``, ``block``, ``words`` of the row in that block)."""
    width = F.col("source_size") / F.col("blocks")

    def edge(k: Column) -> Column:
        return F.when(k == F.col("blocks"), F.col("source_size")).otherwise(F.floor(k * width))

    end = F.col("begin") + F.col("size")
    # One block more on either side, where division may have rounded; pieces without words go.
    near = F.sequence(F.greatest(F.floor(F.col("begin") / width) - 1, F.lit(0)), F.least(F.floor(end / width) + 1, F.col("blocks") - 1))
    pieces = placed.where("size > 0").withColumn("block", F.explode(near))
    words = F.least(end, edge(F.col("block") + 1)) - F.greatest(F.col("begin"), edge(F.col("block")))
    return pieces.select("row", "rank", "block", words.alias("words")).where("words > 0")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, over all documents."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
