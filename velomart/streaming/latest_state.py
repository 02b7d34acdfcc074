"""The newest status per location, held as streaming state.

One state row per location, no watermark and no expiry: rows of any lateness are
accepted, an older row never replaces a newer one, and a late row for a new location
adds it. After every micro-batch the complete state is written out (overwriting the
previous output), so the output always equals the batch result over everything
received so far. Offsets and state live in the query's own checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from velomart.operators.latest import LOCATION, latest_per_key
from velomart.sinks.snapshot import replace_parquet


def start_latest_state_stream(
    status: DataFrame,
    output: str,
    checkpoint: str,
    keys: Sequence[str] = LOCATION,
    tiebreak: Sequence[str] = ("source_offset", "source_pos"),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the latest-state query over a stream of status rows; the complete state is
    written to ``output`` as Parquet after every micro-batch."""
    state = latest_per_key(status, keys, "last_updated", tiebreak)

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_parquet(batch, output)

    writer = state.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger if trigger is not None else {"processingTime": "10 seconds"})).start()
