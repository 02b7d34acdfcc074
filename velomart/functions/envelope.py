"""The producer envelope, rendered as exact text.

The envelope is compared as text downstream, so key order and the single space after
every colon and comma are part of the format. The body is spliced in verbatim, even
when it is empty or not JSON; nothing is escaped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def envelope_text(producer_id: Column, size: Column, message_id: Column, ingestion_time: Column, body: Column) -> Column:
    """``{"metadata": {...}, "payload": BODY}`` with the metadata fields in their fixed order."""
    return F.concat(
        F.lit('{"metadata": {"producer_id": "'),
        F.coalesce(producer_id, F.lit("")),  # a feed without a producer still delivers its body
        F.lit('", "size": '),
        size.cast("string"),
        F.lit(', "message_id": "'),
        message_id,
        F.lit('", "ingestion_time": '),
        ingestion_time.cast("string"),
        F.lit('}, "payload": '),
        body,
        F.lit("}"),
    )
