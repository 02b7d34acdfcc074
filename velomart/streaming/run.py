"""Start the long-running streams from the command line.

    python -m velomart.streaming.run mart     --feeds F (--log-folder L | --kafka K) --out O --checkpoint C
    python -m velomart.streaming.run archive  --feeds F (--log-folder L | --kafka K) --out O --checkpoint C
    python -m velomart.streaming.run producer --feeds F --responses R (--topics-folder T | --kafka K) --checkpoint C
    python -m velomart.streaming.run silence  --feeds F (--log-folder L | --kafka K) --out O --checkpoint C
    python -m velomart.streaming.run audit    --sent S --appended A --out O --checkpoint C

``silence`` keeps a list of the topics' silences, and ``audit`` one of messages that missed their topic, from folders of
Parquet files with the messages sent (message_id, topic, sent_at) and appended (topic, message_id, appended_at).
``--feeds`` is the feed registry (Parquet: feed, topic, producer_id, dialect). ``--kafka``
is the bootstrap server list. ``--once`` processes what is available and stops (a
scheduled catch-up run); without it the streams run until stopped, resuming from their
checkpoints on the next start.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from velomart.schemas import RESPONSE_SCHEMA
from velomart.session import configure_session
from velomart.sinks.topics import TopicTarget
from velomart.sources.topics import TopicLog, read_topic_stream
from velomart.streaming.archive import start_archivers
from velomart.streaming.delivery import start_delivery_audit
from velomart.streaming.mart import MartOutputs, start_station_mart_stream
from velomart.streaming.silence import start_silence_stream
from velomart.streaming.suppress import start_producer


def _log(args) -> TopicLog:
    if args.kafka:
        return TopicLog(kafka_options={"kafka.bootstrap.servers": args.kafka})
    return TopicLog(folder=args.log_folder)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="velomart-streams")
    parser.add_argument("stream", choices=["mart", "archive", "producer", "silence", "audit"])
    parser.add_argument("--feeds", help="feed registry (all but audit)")
    parser.add_argument("--log-folder")
    parser.add_argument("--kafka")
    parser.add_argument("--responses", help="folder of poll responses (producer)")
    parser.add_argument("--topics-folder", help="offline topic folder to publish to (producer)")
    parser.add_argument("--out", help="mart folder (snapshot, table, quarantine, lost) or archive root")
    parser.add_argument("--sent", help="folder of sent messages (audit)")
    parser.add_argument("--appended", help="folder of appended messages (audit)")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--validate", action="store_true", help="check every written snapshot (mart)")
    parser.add_argument("--max-per-trigger", type=int)
    parser.add_argument("--min-partitions", type=int)
    parser.add_argument("--spread-partitions", type=int, help="tasks that parse each micro-batch (mart; by default three for each core)")
    parser.add_argument("--topics", help="comma-separated topics to read; all topics of the feed registry by default")
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    if args.stream != "audit" and not args.feeds:
        parser.error("--feeds is required")

    builder = SparkSession.builder.appName(f"velomart-{args.stream}").config("spark.ui.enabled", "false")
    spark = configure_session(builder.getOrCreate(), streaming=True)
    trigger = {"availableNow": True} if args.once else {"processingTime": "10 seconds"}

    if args.stream == "audit":
        sent = spark.readStream.schema("message_id string, topic string, sent_at timestamp").parquet(args.sent)
        appended = spark.readStream.schema("topic string, message_id string, appended_at timestamp").parquet(args.appended)
        start_delivery_audit(sent, appended, args.out, args.checkpoint, trigger=trigger).awaitTermination()
        return 0

    feeds = spark.read.parquet(args.feeds)
    registered = [r["topic"] for r in feeds.where(F.col("topic").isNotNull()).select("topic").distinct().collect()]
    topics = args.topics.split(",") if args.topics else registered

    if args.stream == "mart":
        out = args.out.rstrip("/")
        outputs = MartOutputs(f"{out}/snapshot", f"{out}/table", f"{out}/quarantine", f"{out}/verdicts" if args.validate else None, f"{out}/lost")
        records = read_topic_stream(spark, _log(args), topics, max_per_trigger=args.max_per_trigger, min_partitions=args.min_partitions)
        queries = [start_station_mart_stream(records, feeds, outputs, args.checkpoint, trigger,
                                             spread_partitions=args.spread_partitions)]
    elif args.stream == "archive":
        queries = start_archivers(spark, _log(args), topics, args.out, args.checkpoint, trigger,
                                  max_per_trigger=args.max_per_trigger)
    elif args.stream == "silence":
        records = read_topic_stream(spark, _log(args), topics, max_per_trigger=args.max_per_trigger)
        queries = [start_silence_stream(records, args.out, args.checkpoint, trigger=trigger)]
    else:
        target = TopicTarget(kafka_options={"kafka.bootstrap.servers": args.kafka}) if args.kafka else TopicTarget(folder=args.topics_folder)
        reader = spark.readStream.schema(RESPONSE_SCHEMA)
        if args.max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(args.max_per_trigger))
        registry = feeds.select("feed", "producer_id", "topic")
        queries = [start_producer(reader.parquet(args.responses), registry, target, args.checkpoint, trigger)]

    for query in queries:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
