"""From raw documents to training data: filter, deduplicate, mix and tokenise.

Each stage takes all that the one before it kept and, but for the last, returns the columns of the
``documents`` table. Stages are written as Parquet in the session's shared work folder and read back, so
a lost executor never sets the work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.bitmaps import with_listed
from velomart.llm.line_templates import drop_recurring_lines
from velomart.llm.mixing import mix_sources
from velomart.llm.near_copies import near_copies
from velomart.llm.quality import accept_quality, held_out, train_quality
from velomart.llm.segmentations import default_model, sample_segmentations
from velomart.llm.stages import stored
from velomart.sources.tables import read_table


# Documents that share this percentage of their word shingles are near duplicates.
NEAR_PERCENT = 80


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return accept_quality(docs, train_quality(docs, labels, metadata=["n_chars"]), metadata=["n_chars"])


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring lines. A document of which only blanks are left goes."""
    cleaned = drop_recurring_lines(docs)
    changed = F.col("_n_dropped") > 0
    cleaned = cleaned.where(~changed | F.col("text").rlike("[^\\x20\\x09-\\x0D]"))
    return cleaned.withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id. Rows that repeat an id stay or go
    together, and a document without an id stays."""
    dropped = near_copies(docs, NEAR_PERCENT).where("not kept").select(F.col("id").alias("doc_id"))
    return with_listed(docs, "doc_id", dropped, "_dropped").where("not _dropped").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice. A document at the edge of the last
    block counts when at least half of it is taken. Texts without words go, rows that repeat an id are taken as
    often as the one taken most, and a document without an id stays once."""
    taken = mix_sources(docs).where("size > 0").select(F.col("id").alias("doc_id"), F.round(F.col("taken") / F.col("size")).alias("times"))
    taken = stored(taken.where("times > 0"), "pipeline")
    # Lists of ids are narrow enough to be sent to all tasks, so no text is shuffled.
    marked = with_listed(with_listed(docs, "doc_id", taken, "_once"), "doc_id", taken.where("times > 1"), "_twice")
    times = F.when(F.col("doc_id").isNull(), 1).otherwise(F.col("_once").cast("int") + F.col("_twice").cast("int"))
    return marked.withColumn("_n", F.explode(F.array_repeat(F.lit(1), times))).select(docs.columns)


def segmentations(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Distinct sampled segmentations of each document as piece ids, one row each, with the scores that weight them."""
    return sample_segmentations(docs, default_model()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", quality),
    ("line dedup", lines),
    ("near dedup", near_duplicates),
    ("source mix", mix),
    ("sampled segmentations", segmentations),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
