"""The producer side: change suppression of poll responses, metadata stamping, the exact
envelope, and publishing to each feed's topic.

Change suppression is consecutive, not global: per feed, in poll order and after NULL
bodies are discarded, a response is kept when its body differs as exact text from the
previous remaining one; the first is compared with ''. So ``A A B A`` gives ``A B A``.
The comparison runs on ordered windows over bounded ranges of poll numbers (see
``operators.ordered``), so a feed holding a third of all responses is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions.envelope import envelope_text
from velomart.operators.joins import broadcast_if_small
from velomart.operators.ordered import DEFAULT_BUCKET, previous_in_order
from velomart.session import run_folder
from velomart.sinks.topics import TopicTarget, publish, read_published
from velomart.sources.tables import read_table


def suppress(
    responses: DataFrame,
    bucket_size: int = DEFAULT_BUCKET,
    key: str = "feed",
    order: str = "seq",
    body: str = "body",
    remembered: DataFrame | None = None,
) -> DataFrame:
    """Rows whose ``body`` differs from the previous remaining body of their ``key``, in
    ``order`` (a numeric column); NULL bodies are discarded first. Bodies are compared by their
    SHA-256 digest, so each body is shuffled once, with its own row.

    The first body of a key is compared with '', or with that of which ``remembered`` (the key and a
    ``digest``) has the digest."""
    bodies = responses.where(F.col(body).isNotNull()).withColumn("_digest", F.sha2(F.col(body), 256))
    with_prev = previous_in_order(bodies, (key,), order, "_digest", "_prev", bucket_size)
    before = [F.col("_prev"), F.sha2(F.lit(""), 256)]
    if remembered is not None:
        with_prev = with_prev.join(broadcast_if_small(remembered.select(key, F.col("digest").alias("_remembered"))), key, "left")
        before.insert(1, F.col("_remembered"))
    kept = with_prev.where(F.col("_digest") != F.coalesce(*before))
    return kept.drop("_digest", "_prev", "_prev_order", "_remembered")


def stamp(responses: DataFrame, registry: DataFrame, message_id: Column | None = None, now: Column | None = None) -> DataFrame:
    """Add producer_id (from the registry), size (declared length, -1 when unknown),
    message_id (a random UUID unless given) and ingestion_time (epoch milliseconds)."""
    producers = broadcast_if_small(registry.select("feed", "producer_id", "topic"))
    joined = responses.join(producers, "feed", "left")
    return joined.select(
        "*",
        F.coalesce(F.col("content_length"), F.lit(-1)).cast("long").alias("size"),
        (message_id if message_id is not None else F.expr("uuid()")).alias("message_id"),
        F.unix_millis(now if now is not None else F.current_timestamp()).alias("ingestion_time"),
    )


def wrap(stamped: DataFrame) -> DataFrame:
    """Add ``key`` (message id bytes) and ``value`` (exact envelope bytes)."""
    text = envelope_text(F.col("producer_id"), F.col("size"), F.col("message_id"), F.col("ingestion_time"), F.col("body"))
    return stamped.withColumn("key", F.encode("message_id", "UTF-8")).withColumn("value", F.encode(text, "UTF-8"))


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_responses").select("feed", "seq", "fetched_at", "body", "content_length")


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = read_table(spark, tables_dir, "feeds")
    return feeds.where(F.col("feed").isNotNull()).select("feed", "producer_id", "topic").dropDuplicates(["feed"])


def suppress_unchanged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The responses change suppression lets through: feed, seq, fetched_at, body."""
    return suppress(_responses(spark, tables_dir)).select("feed", "seq", "fetched_at", "body")


def feed_change_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: polls with a body, responses published after suppression, and their share."""
    responses = _responses(spark, tables_dir)
    polls = responses.groupBy("feed").agg(F.count("body").alias("polls"))
    published = suppress(responses).groupBy("feed").agg(F.count(F.lit(1)).alias("published"))
    joined = polls.join(published, "feed", "left")
    return joined.select(
        "feed",
        "polls",
        F.coalesce("published", F.lit(0)).cast("long").alias("published"),
        F.when(F.col("polls") > 0, F.coalesce("published", F.lit(0)) / F.col("polls")).alias("share"),
    )


def stamp_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response with producer id, declared size, a fresh message id and the ingestion time."""
    stamped = stamp(_responses(spark, tables_dir), _registry(spark, tables_dir))
    return stamped.select("feed", "seq", "producer_id", "size", "message_id", "ingestion_time", "body")


def replay_stamp(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Stamp with replay-safe stand-ins: id ``feed:seq`` and the fetch time as ingestion time."""
    message_id = F.concat(F.col("feed"), F.lit(":"), F.col("seq").cast("string"))
    return stamp(responses, registry, message_id, F.col("fetched_at"))


def wrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes of every response with a body, keyed by a replay-safe message id."""
    responses = _responses(spark, tables_dir).where(F.col("body").isNotNull())
    return wrap(replay_stamp(responses, _registry(spark, tables_dir))).select("feed", "seq", "key", "value")


def topic_sink(spark: SparkSession, tables_dir: str, target: TopicTarget | None = None) -> DataFrame:
    """Publish the replay-keyed envelopes to their feed's topic and read every topic back."""
    target = target or TopicTarget(folder=f"{run_folder(spark, 'topic_sink')}/topics")
    responses = _responses(spark, tables_dir).where(F.col("body").isNotNull())
    envelopes = wrap(replay_stamp(responses, _registry(spark, tables_dir)))
    publish(envelopes.select("topic", "key", "value", "feed", "seq"), target)
    return read_published(spark, target).select("topic", "key", "value")


def ingest_responses(spark: SparkSession, tables_dir: str, target: TopicTarget | None = None,
                     bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Producer job: suppress unchanged responses, stamp and wrap them, publish each to its
    feed's topic, and return what was published (feed, seq, topic, key, value).

    Ids and the clock are drawn once, when the records are written; the returned rows are
    read back from the topics, so they are exactly the published ones.
    """
    target = target or TopicTarget(folder=f"{run_folder(spark, 'ingest_responses')}/topics")
    kept = suppress(_responses(spark, tables_dir), bucket_size)
    envelopes = wrap(stamp(kept, _registry(spark, tables_dir)))
    publish(envelopes.select("topic", "key", "value", "feed", "seq"), target)
    return read_published(spark, target).select("feed", "seq", "topic", "key", "value")


POLL_RANGE = 1 << 10


def feed_poll_gaps(spark: SparkSession, tables_dir: str, range_size: int = POLL_RANGE) -> DataFrame:
    """Per planned polling window: its poll slots, how many no response answers, and the longest
    run of unanswered slots.

    Windows meet responses by feed and range of ``range_size`` slots, so a busy feed is
    spread over its ranges; only answered slots are compared, missing ones are never listed.
    """
    windows = read_table(spark, tables_dir, "poll_windows").select("window_id", "feed", "first_seq", "last_seq").dropDuplicates(["window_id"])
    span = F.col("last_seq") - F.col("first_seq") + 1
    windows = windows.withColumn("slots", F.greatest(span, F.lit(0)).cast("long"))

    def slot_range(c: str) -> Column:
        return F.floor(F.col(c) / F.lit(range_size)).cast("long")

    planned = windows.where("slots > 0").withColumn("_range", F.explode(F.sequence(slot_range("first_seq"), slot_range("last_seq"))))
    polls = read_table(spark, tables_dir, "feed_responses").select("feed", "seq").distinct().withColumn("_range", slot_range("seq"))
    answered = planned.join(polls, ["feed", "_range"]).where(F.col("seq").between(F.col("first_seq"), F.col("last_seq")))
    compared = previous_in_order(answered.select("window_id", "first_seq", "last_seq", "seq"), ("window_id",), "seq", "seq", "_before", range_size)
    gap = F.col("seq") - F.coalesce(F.col("_before"), F.col("first_seq") - 1) - 1
    found = compared.groupBy("window_id").agg(
        F.count(F.lit(1)).alias("_answered"), F.max(gap).alias("_gap"), (F.max("last_seq") - F.max("seq")).alias("_tail")
    )
    return windows.join(found, "window_id", "left").select(
        "window_id",
        "feed",
        "slots",
        (F.col("slots") - F.coalesce("_answered", F.lit(0))).alias("missing"),
        F.coalesce(F.greatest("_gap", "_tail"), F.col("slots")).alias("longest_gap"),
    )
