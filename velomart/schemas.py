"""Schemas shared by every job: the transport record, the feed document and the status record.

The station status record is positional: its nine columns keep this order in every
job, in the CSV snapshot and in the served table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a station status, in their published order.
STATUS_COLUMNS = (
    "bikes_available",
    "docks_available",
    "is_renting",
    "is_returning",
    "last_updated",
    "station_id",
    "name",
    "latitude",
    "longitude",
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("bikes_available", T.IntegerType()),
        T.StructField("docks_available", T.IntegerType()),
        T.StructField("is_renting", T.BooleanType()),
        T.StructField("is_returning", T.BooleanType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# Position of a status row in the topic log: which record and which array element.
SOURCE_COLUMNS = ("topic", "partition", "offset", "pos")

# Columns of a topic record, as Spark's Kafka source delivers them.
TRANSPORT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Columns of a raw poll response, before change suppression.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("content_length", T.LongType()),
    ]
)

# Flag encodings of the feeds: the registry names one per feed.
NUMERIC = "numeric"
BOOLEAN = "boolean"
DIALECTS = (NUMERIC, BOOLEAN)

# The part of a feed document the jobs read. Every number is read as a double so that
# 5.9 bikes survives parsing and can be truncated; unknown keys are skipped by the parser.
# Both dialects' flags are declared: a numeric feed's flags are numbers, a boolean
# feed's are true/false. A type mismatch in any declared field marks the record for
# an exact diagnosis (see operators.parse).
_D = T.DoubleType()
_S = T.StringType()
EXTRA_SCHEMA = T.StructType(
    [
        T.StructField("renting", _D),
        T.StructField("returning", _D),
        T.StructField("bonus", T.BooleanType()),
        T.StructField("banking", T.BooleanType()),
        T.StructField("last_updated", _D),
    ]
)
STATION_SCHEMA = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("name", _S),
        T.StructField("timestamp", _S),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
        T.StructField("free_bikes", _D),
        T.StructField("empty_slots", _D),
        T.StructField("extra", EXTRA_SCHEMA),
    ]
)
# The producer metadata at the top of every envelope.
METADATA_SCHEMA = T.StructType(
    [
        T.StructField(
            "metadata",
            T.StructType(
                [
                    T.StructField("producer_id", _S),
                    T.StructField("size", T.LongType()),
                    T.StructField("message_id", _S),
                    T.StructField("ingestion_time", T.LongType()),
                ]
            ),
        )
    ]
)

CORRUPT_COLUMN = "_corrupt_record"
# The declared envelope: producer metadata (read, never checked) and the network document.
DOCUMENT_SCHEMA = T.StructType(
    [
        METADATA_SCHEMA.fields[0],
        T.StructField(
            "payload",
            T.StructType(
                [T.StructField("network", T.StructType([T.StructField("stations", T.ArrayType(STATION_SCHEMA))]))]
            ),
        ),
        T.StructField(CORRUPT_COLUMN, _S),
    ]
)

# Strict JSON: no single quotes, no NaN or Infinity tokens, no comments.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
}
