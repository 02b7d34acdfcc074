"""Any streaming result kept as a CSV snapshot: the whole result replaces the snapshot
after every micro-batch (complete output mode through ``foreachBatch``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from velomart.sinks.snapshot import write_snapshot


def start_snapshot_stream(
    result: DataFrame,
    path: str,
    checkpoint: str,
    single_file: bool = False,
    trigger: dict | None = None,
    output_mode: str = "complete",
) -> StreamingQuery:
    """Rewrite the CSV snapshot at ``path`` with each micro-batch's complete result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, path, single_file=single_file)

    writer = result.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger if trigger is not None else {"processingTime": "10 seconds"})).start()
