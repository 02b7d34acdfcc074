"""Record-level projections of topic records: payload text, producer metadata, processing date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.functions.timestamps import utc_date_text
from velomart.operators.parse import evaluate_once, is_complete_json
from velomart.schemas import JSON_OPTIONS, METADATA_SCHEMA

POSITION = ("topic", "partition", "offset")


def decode_payload(records: DataFrame, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """The record value as UTF-8 text named ``raw_payload``, after the ``keep`` columns."""
    return records.select(*keep, F.col("value").cast("string").alias("raw_payload"))


def envelope_metadata(records: DataFrame) -> DataFrame:
    """Producer id, declared size, message id and ingestion time from each envelope.

    Fields are NULL when the value is not one complete JSON object, when ``metadata`` is
    absent, or when the field is missing, null or of the wrong type. The payload is skipped
    by the parser, not read.
    """
    raw = F.col("value").cast("string")
    options = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    parsed = F.when(is_complete_json(raw), F.from_json(raw, METADATA_SCHEMA, options)["metadata"])
    meta = evaluate_once(records.select(*POSITION, "value"), parsed, "_meta")
    return meta.select(
        *POSITION,
        F.col("_meta.producer_id").alias("producer_id"),
        F.col("_meta.size").alias("size"),
        F.col("_meta.message_id").alias("message_id"),
        F.col("_meta.ingestion_time").alias("ingestion_time"),
    )


def ingest_date(df: DataFrame, now: Column | None = None, name: str = "date") -> DataFrame:
    """Add the processing date as ``yyyy-MM-dd`` text: the UTC date of ``now``, not of any event.

    ``now`` defaults to the query's current timestamp, the same on every row of one run.
    """
    clock = now if now is not None else F.current_timestamp()
    return df.withColumn(name, utc_date_text(clock))
