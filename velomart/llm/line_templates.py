"""Dropping lines that follow a template recurring across documents.

Lines are parsed by a tree of fixed depth: number of tokens, then the leading tokens. Tokens with digits
are variable fields. Most of a line must be constant, so the tokens that the most lines of its leaf share
at their places tell how common its template is. Tokens far less common than those are variable as well,
however many lines share them: the values of a field recur too when there are many lines. Lines with equal
constants and equal places of variable fields follow one template. A template found in ``min_documents`` documents or more is dropped
from all of them except the one with the smallest id, so nothing is lost that copies have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.bitmaps import bitmap_of, join_found, with_membership
from velomart.llm.stages import stored
from velomart.sources.tables import read_table

MIN_DOCUMENTS = 3
# Lines are told apart by their first 3 tokens, those under 8 tokens by 2.
LEADING_TOKENS, SHORT_LEADING_TOKENS, SHORT_LINE = 3, 2, 8
# Lines with a smaller share of constant tokens are compared without further variable fields.
CONSTANT_SHARE = 0.7
# With fewer tokens, one variable field would exceed what that share leaves.
MIN_TOKENS = 4
# A constant token is in at least this share of the lines that have the rarest token of that constant part.
COMMON_SHARE = 0.5
VARIABLE = "<*>"


def masked_line(line: Column) -> Column:
    """The line without outer blanks, with one space between tokens and every token that has a digit replaced."""
    line = F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    line = F.when(line.rlike(r"[\t\r\x0b\x0c]|  "), F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<![^\s])[^\s0-9]*+[0-9][^\s]*+", VARIABLE)).otherwise(line)


def _lines(docs: DataFrame) -> DataFrame:
    """(``id``, ``row``, ``place``, ``line``, ``key``, ``leaf``) of every line that isn't blank; ``line`` is masked."""
    # Lines are masked before they become rows, so that no later expression masks them again.
    lines = docs.select("id", "row", F.posexplode(F.transform(F.split("text", "\n"), masked_line)).alias("place", "line")).where("line != ''")
    tokens = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    short, long = (F.substring_index("line", " ", n) for n in (SHORT_LEADING_TOKENS, LEADING_TOKENS))
    leaf = F.when(tokens >= MIN_TOKENS, F.xxhash64(tokens, F.when(tokens < SHORT_LINE, short).otherwise(long)))
    return lines.withColumn("key", F.xxhash64("line")).withColumn("leaf", leaf)


def _templates(lines: DataFrame, min_documents: int) -> DataFrame:
    """(``key``, ``template``) of lines with variable fields beyond those with digits."""
    leaves = lines.where("leaf is not null").select("leaf", "key").distinct().groupBy("leaf").agg(F.count("*").alias("n"))
    leaves = stored(leaves.where(F.col("n") >= min_documents).select("leaf"), "line_templates")
    near = with_membership(lines.select("leaf", "key", "line"), F.col("leaf"), bitmap_of(leaves, "leaf"), "near").where("near")
    near = stored(near.select("leaf", "key", "line").distinct().join(leaves, "leaf"), "line_templates")
    # Tokens travel as hashes with their leaf and place; variable fields stay behind. They are counted before there is a row for each.
    words = F.split("line", " ")
    tokens = near.withColumn("size", F.size(words)).select("key", "leaf", "size", F.posexplode(words).alias("place", "token"))
    tokens = tokens.where(F.col("token") != VARIABLE).select("key", "size", F.xxhash64("leaf", "place", "token").alias("field"))
    shared = tokens.groupBy("field").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    tokens = join_found(tokens, stored(shared, "line_templates"), "field")
    # A sum over places names the template whatever the order of its tokens.
    name = F.shiftright("field", 16).alias("name")
    rebuilt = tokens.groupBy("key").agg(F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("n", name)), asc=False).alias("tokens"))
    rebuilt = rebuilt.withColumn("least", F.ceil(F.col("size") * F.lit(CONSTANT_SHARE)).cast("int")).where(F.size("tokens") >= F.col("least"))
    usual = F.element_at("tokens", F.col("least"))["n"]
    constant = F.filter("tokens", lambda t: t["n"] >= usual * F.lit(COMMON_SHARE))
    places = F.aggregate(constant, F.lit(0).cast("long"), lambda total, t: total + t["name"])
    return rebuilt.select("key", F.xxhash64(places).alias("template"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """All columns of ``docs``, with the text rid of recurring lines, and ``_n_lines`` and ``_n_dropped``.

    Blank lines are kept, as is a text in which nothing recurs, byte for byte. A null text stays null and
    has no lines. Lines repeated within one document count once. Rows that repeat an id are one document.
    An empty table gives an empty result.
    """
    numbered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    numbered = numbered.withColumn("row", F.xxhash64("id", "text"))
    lines = stored(_lines(numbered), "line_templates", compression="zstd")  # as long as all texts
    templates = stored(_templates(lines, min_documents), "line_templates")
    # Most lines have no variable fields beyond those with digits. They keep their key and aren't shuffled.
    lines = with_membership(lines.select("id", "row", "place", "key"), F.col("key"), bitmap_of(templates, "key"), "near")
    named = lines.where("near").join(templates, "key", "left").unionByName(lines.where("not near"), allowMissingColumns=True)
    named = stored(named.select("id", "row", "place", F.coalesce("template", "key").alias("template")), "line_templates")

    recurring = named.select("template", "id").distinct().groupBy("template").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    recurring = stored(recurring.where(F.col("n") >= min_documents).select("template", "first"), "line_templates")
    dropped = join_found(named, recurring, "template").where("id != first")
    # One character for each line up to the last dropped one, so that a line is looked up without a search.
    places = F.col("places")
    marks = F.transform(places, lambda p, i: F.concat(F.repeat(F.lit("-"), p - F.coalesce(F.get(places, i - 1), F.lit(-1)) - 1), F.lit("x")))
    dropped = dropped.groupBy("row").agg(F.sort_array(F.collect_set("place")).alias("places"))
    dropped = stored(dropped.select("row", F.size("places").alias("n"), F.encode(F.array_join(marks, ""), "UTF-8").alias("marks")), "line_templates")

    # Only texts that may lose lines are shuffled.
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64(id_col, text_col).alias("row"))
    whole = with_membership(whole, F.col("row"), bitmap_of(dropped, "row"), "near")
    whole = whole.where("near").join(dropped.hint("merge"), "row", "left").unionByName(whole.where("not near"), allowMissingColumns=True)
    text = F.col("doc")[text_col]
    pieces = F.split(text, "\n")
    kept = F.filter(pieces, lambda _, i: F.substring("marks", i + 1, F.lit(1)) != F.encode(F.lit("x"), "UTF-8"))
    text = F.when(F.col("marks").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return whole.select(
        *[(text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns],
        F.when(F.col("doc")[text_col].isNull(), 0).otherwise(F.size(pieces)).cast("long").alias("_n_lines"),
        F.coalesce("n", F.lit(0)).cast("long").alias("_n_dropped"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    cleaned = drop_recurring_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"), "text")
