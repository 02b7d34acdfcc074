"""Parsing topic records: classify each record, set bad ones aside, flatten the good ones.

A record is *bad* for the first reason that applies:

``corrupt``
    the value is not one complete JSON object;
``no_stations``
    ``payload.network.stations`` is missing or not an array;
``no_extra``
    a station lacks an ``extra`` object;
``bad_type``
    a station's ``free_bikes``, ``empty_slots``, ``latitude`` or ``longitude`` is present,
    not null and not a JSON number, or a flag of the feed's dialect has the wrong JSON
    type (numbers for ``numeric`` feeds, true/false for ``boolean`` feeds);
``overflow``
    a count truncated toward zero lies outside the 32-bit integer range.

``metadata`` is never checked, and an empty station array is good.

Design: every record is parsed once by ``from_json`` with the narrow typed schema of
``schemas.DOCUMENT_SCHEMA``. The parser keeps going past a type mismatch and marks the
record in its corrupt-record column, so the common case costs one parse. Only marked
records (rare) are parsed again as VARIANT, where the JSON type of every field is
visible and the reason can be named exactly. A mismatch in a field that does not
matter for the record's dialect leaves the record good. Completeness (no trailing
text after the object) is checked by what follows the value in an array around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.schemas import BOOLEAN, CORRUPT_COLUMN, DOCUMENT_SCHEMA, JSON_OPTIONS, NUMERIC

REASONS = ("corrupt", "no_stations", "no_extra", "bad_type", "overflow")

# Bounds of a count after truncation toward zero: trunc(x) fits in INT exactly when
# -2147483649 < x < 2147483648.
_INT_UPPER = 2147483648.0
_INT_LOWER = -2147483649.0

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _out_of_int(x: Column) -> Column:
    return x.isNotNull() & ((x >= F.lit(_INT_UPPER)) | (x <= F.lit(_INT_LOWER)))


def is_complete_json(text: Column) -> Column:
    """True when the text is exactly one JSON value (no trailing content).

    The text is put into an array with its own 64-bit hash behind it. The hash is the second element only if the text
    is one value: a text that holds more elements, or closes the array itself, would have to contain its own hash.
    """
    mark = F.xxhash64(text).cast("string")
    array = F.concat(F.lit("["), text, F.lit(", "), mark, F.lit("]"))
    return F.coalesce(F.get_json_object(array, "$[1]") == mark, F.lit(False))


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _number_or_null(v: Column) -> Column:
    t = _variant_type(v)
    return v.isNull() | t.isin("VOID", *_NUMBER_TYPES) | t.startswith("DECIMAL")


def _boolean_or_null(v: Column) -> Column:
    return v.isNull() | _variant_type(v).isin("VOID", "BOOLEAN")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _diagnose(raw: Column, dialect: Column) -> Column:
    """Exact reason for a record the typed parser marked, or NULL when it is good after all."""
    doc = F.try_parse_json(raw)
    stations = F.try_variant_get(doc, "$.payload.network.stations", "array<variant>")

    def lacks_extra(e: Column) -> Column:
        return ~F.coalesce(_variant_type(_field(e, "extra")).startswith("OBJECT"), F.lit(False))

    def wrong_type(e: Column) -> Column:
        numbers_ok = (
            _number_or_null(_field(e, "free_bikes"))
            & _number_or_null(_field(e, "empty_slots"))
            & _number_or_null(_field(e, "latitude"))
            & _number_or_null(_field(e, "longitude"))
        )
        extra = _field(e, "extra")
        numeric_ok = _number_or_null(_field(extra, "renting")) & _number_or_null(_field(extra, "returning"))
        boolean_ok = _boolean_or_null(_field(extra, "bonus")) & _boolean_or_null(_field(extra, "banking"))
        flags_ok = (
            F.when(dialect == NUMERIC, numeric_ok).when(dialect == BOOLEAN, boolean_ok).otherwise(F.lit(True))
        )
        return ~(numbers_ok & flags_ok)

    def overflows(e: Column) -> Column:
        return _out_of_int(F.try_variant_get(e, "$.free_bikes", "double")) | _out_of_int(
            F.try_variant_get(e, "$.empty_slots", "double")
        )

    return (
        F.when(doc.isNull() | ~_variant_type(doc).startswith("OBJECT"), F.lit("corrupt"))
        .when(stations.isNull(), F.lit("no_stations"))
        .when(F.exists(stations, lacks_extra), F.lit("no_extra"))
        .when(F.exists(stations, wrong_type), F.lit("bad_type"))
        .when(F.exists(stations, overflows), F.lit("overflow"))
    )


def _fast_reason(stations: Column) -> Column:
    """Reason for a record the typed parser accepted: only structural checks remain."""
    return (
        F.when(stations.isNull(), F.lit("no_stations"))
        .when(F.exists(stations, lambda s: s.isNull() | s["extra"].isNull()), F.lit("no_extra"))
        .when(
            F.exists(stations, lambda s: _out_of_int(s["free_bikes"]) | _out_of_int(s["empty_slots"])),
            F.lit("overflow"),
        )
    )


def evaluate_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Filters on a projected column are pushed below the projection by substituting the
    expression, which would evaluate a costly parse once per filter. A one-element
    ``explode`` yields the value from a generator, which the optimizer does not inline.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def classify_records(records: DataFrame, payload: str = "raw_payload", dialect: str = "dialect") -> DataFrame:
    """Add ``reason`` (NULL for a good record) and the typed ``stations`` array.

    ``records`` needs the decoded payload text and the feed's dialect; all other columns
    are kept. Bad records keep their row, so nothing is lost silently. The JSON is parsed
    once per record, and the reason is computed once.
    """
    # The typed parser takes the last of repeated keys; the second parse must accept them too.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = F.col(payload)
    parsed = evaluate_once(records, F.from_json(raw, DOCUMENT_SCHEMA, JSON_OPTIONS), "_doc")
    stations = F.col("_doc.payload.network.stations")
    reason = (
        F.when(~is_complete_json(raw), F.lit("corrupt"))
        .when(F.col(f"_doc.{CORRUPT_COLUMN}").isNotNull(), _diagnose(raw, F.col(dialect)))
        .otherwise(_fast_reason(stations))
    )
    return evaluate_once(parsed, reason, "reason").withColumn("stations", stations).drop("_doc")


def quarantined(classified: DataFrame) -> DataFrame:
    """The bad records with their reason, keyed by their position in the log."""
    return classified.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")


def flatten_stations(
    classified: DataFrame, keep: tuple[str, ...] = ("dialect",), on_error: str = "quarantine"
) -> DataFrame:
    """One row per station of every good record, with its 0-based position in the array.

    Columns: topic, partition, offset, pos, station_id, name, last_updated, latitude,
    longitude, free_bikes, empty_slots, the station's ``extra`` struct, then ``keep``.
    With ``on_error="quarantine"`` (the default) bad records are left out, to be listed by
    ``quarantined``; with ``on_error="fail"`` the first bad record stops the query.
    """
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("bad record ("), F.col("reason"), F.lit(") at "), F.col("topic"),
                                         F.lit(":"), F.col("partition").cast("string"), F.lit(":"),
                                         F.col("offset").cast("string")))
        classified = classified.withColumn("reason", F.when(F.col("reason").isNotNull(), failure))
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    good = classified.where(F.col("reason").isNull())
    exploded = good.select("topic", "partition", "offset", *keep, F.posexplode("stations").alias("pos", "s"))
    return exploded.select(
        "topic",
        "partition",
        "offset",
        F.col("pos").cast("int").alias("pos"),
        F.col("s.id").alias("station_id"),
        F.col("s.name").alias("name"),
        F.col("s.timestamp").alias("last_updated"),
        F.col("s.latitude").alias("latitude"),
        F.col("s.longitude").alias("longitude"),
        F.col("s.free_bikes").alias("free_bikes"),
        F.col("s.empty_slots").alias("empty_slots"),
        F.col("s.extra").alias("extra"),
        *keep,
    )
