"""Exact duplicates by progressive refinement: length, then a hash of the first characters, then the full digest.

Texts are equal when identical after lower-casing A-Z only; a null text counts as empty. The first
pass reads of each text its length and leading characters, and keeps the (length, prefix) groups
that hold more than one row. Which groups these are goes to the second pass as a bitmap of fixed
size, so no text is shuffled: a text whose bit is set is read in full and digested, any other is
known to be unique. A bit shared by chance costs one needless digest and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.bitmaps import bitmap_of, with_membership
from velomart.llm.stages import stored
from velomart.sources.tables import read_table

PREFIX_CHARS = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. Pure ASCII text takes the fast built-in path."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_all: bool = False) -> DataFrame:
    """One row per input row: ``id``, ``keep_id`` (the largest id among equal texts), ``group_size``,
    ``kept`` and ``digest`` (SHA-256 of the normalised text in hexadecimal).

    ``digest`` is null for texts known to be unique without it, unless ``digest_all`` asks for every
    digest. Rows with equal text and equal id are all kept or all dropped together. Null and empty
    texts form one group; an empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    length = F.octet_length("text")
    prefix = F.xxhash64(length, lower_ascii(F.substring("text", 1, PREFIX_CHARS)))

    groups = rows.groupBy(length.alias("length"), prefix.alias("prefix")).agg(F.count("*").alias("n"))
    marked = with_membership(rows, prefix, bitmap_of(groups.where("n > 1"), "prefix"), "shared")
    full = F.sha2(lower_ascii(F.col("text")), 256)
    digests = marked.select(
        "id", "shared", (full if digest_all else F.when(F.col("shared"), full)).alias("digest")
    )
    digests = stored(digests, "exact_copies")

    groups = digests.where("shared").groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("n")).where("n > 1")
    groups = stored(groups, "exact_copies")
    # The stored group table is shuffled like the rows, so adaptive execution can split a digest that many rows share.
    return digests.join(groups, "digest", "left").select(
        "id",
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("id"), F.lit(True)).alias("kept"),
        "digest",
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents; of equal texts the one with the largest id stays."""
    found = exact_copies(read_table(spark, tables_dir, "documents"), digest_all=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
