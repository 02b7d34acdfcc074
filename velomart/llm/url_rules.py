"""Judging URLs by host and path rules, as a sorted range join.

A rule fits its host and all subdomains where the path of the URL starts with that of the rule. Hosts are
written backwards, so that a host and its subdomains share a prefix and every rule covers one interval of
the sorted keys. Intervals of prefixes nest or are disjoint. URLs and interval starts are therefore sorted
together, and each URL takes over the stack of intervals that were open at the last start before it, less
those that it has left. One such sweep over hosts finds the rule hosts of a URL, and a second one over the
paths below these hosts finds the rules.

URLs are sorted by key and row, so one very common host is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.llm.exact_copies import lower_ascii
from velomart.llm.stages import stored
from velomart.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
# (host, path, verdict)
RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; '' without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host written backwards, closed by a dot: a prefix of the keys of all its subdomains."""
    return F.concat(F.reverse(host), F.lit("."))


def nested_prefixes(prefixes: DataFrame) -> DataFrame:
    """(``key``, ``stack``) for every distinct ``key``: the keys that are a prefix of it, itself last."""
    keys = prefixes.select("key").distinct()
    heads = keys.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n"))
    heads = heads.select(F.col("key").alias("inner"), F.expr("left(key, n)").alias("key"))
    # Of two prefixes of one key the shorter one sorts first.
    return heads.join(keys, "key").groupBy(F.col("inner").alias("key")).agg(F.sort_array(F.collect_list("key")).alias("stack"))


def with_open_prefixes(rows: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``open``: all of ``prefixes`` (column ``key``) that the row's ``key`` starts with, the longest last.

    ``rows`` needs a unique number ``row`` beside its ``key``.
    """
    starts = nested_prefixes(prefixes).withColumn("starts", F.lit(True))
    merged = rows.withColumn("starts", F.lit(False)).unionByName(starts, allowMissingColumns=True)
    merged = merged.withColumn("later", ~F.col("starts"))
    merged = stored(merged.repartitionByRange("key", "later", "row").withColumn("part", F.spark_partition_id()), "url_rules")

    # The last start before each part, for the rows that come before the part's own first start.
    last = merged.groupBy("part").agg(F.max_by("stack", F.when(F.col("starts"), F.col("key"))).alias("last"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    carried = last.select("part", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", "later").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = merged.withColumn("top", F.last("stack", ignorenulls=True).over(sweep)).where("later").join(carried, "part")
    stack = F.coalesce("top", "carried", F.array().cast("array<string>"))
    return swept.select(*rows.columns, F.filter(stack, lambda prefix: F.startswith(F.col("key"), prefix)).alias("open"))


def judge_urls(urls: DataFrame, rules: Iterable[tuple[str, str, str]] | DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """One row per input row: ``id``, ``host``, ``path``, ``rule`` (host and path of the rule that decides, or null)
    and ``verdict``.

    Of the rules that fit a URL the one with the longest host decides, then the one with the longest path. If a
    rule stands there with both verdicts, it blocks. Where none fits, ``default`` holds: URLs without ``://``, nulls
    among them, have neither host nor path, and no rule fits them. Rules without a host, and rules whose path is
    null, are ignored; a rule may have an empty path. ``rules`` may be a DataFrame with the columns host, path and
    verdict, of any size. An empty table gives an empty result; other columns are ignored.
    """
    if not isinstance(rules, DataFrame):
        listed = [F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict")) for host, path, verdict in rules]
        rules = urls.sparkSession.range(1).select(F.inline(F.array(*listed)))
    rules = rules.where("host != '' and path is not null").withColumn("host", lower_ascii(F.col("host")))
    rules = rules.groupBy(host_key(F.col("host")).alias("host"), "path", F.concat("host", "path").alias("rule"))
    rules = stored(rules.agg(F.max("verdict").alias("verdict")), "url_rules")  # 'block' is the greater

    rows = urls.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "url_rules")
    hosts = with_open_prefixes(rows.where("host != ''").select("row", "path", host_key(F.col("host")).alias("key")), rules.select(F.col("host").alias("key")))

    # A blank ends the host: paths of one host then sort together, and no host reaches into another's paths.
    below = hosts.select("row", F.explode("open").alias("host"), "path").select("row", F.concat("host", F.lit(" "), "path").alias("key"))
    named = rules.select(F.concat("host", F.lit(" "), "path").alias("key"), F.length("host").alias("reach"), "rule", "verdict")
    found = with_open_prefixes(below, named).select("row", F.try_element_at("open", F.lit(-1)).alias("key"))
    decided = found.join(named, "key").groupBy("row").agg(F.max_by(F.struct("rule", "verdict"), "reach").alias("by"))
    return rows.join(decided, "row", "left").select(
        "id", "host", "path", F.col("by.rule").alias("rule"), F.coalesce("by.verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the rules of ``RULES`` allow; pages that no rule fits are allowed."""
    return judge_urls(read_table(spark, tables_dir, "pages"), RULES).withColumnRenamed("id", "page_id")
