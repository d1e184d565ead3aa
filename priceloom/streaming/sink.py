"""A streaming sink that applies each micro-batch to a table store exactly once.

Sources revise figures years later, so late data is always accepted and no watermark could safely evict state.
The jobs therefore keep their state in the stored tables, not in the executors' state store.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from priceloom import files
from priceloom.storage.tables import Draft, TableStore

BatchStep = Callable[[Draft, DataFrame], object]


def apply_batch_once(
    store: TableStore,
    step: BatchStep,
    batch_df: DataFrame,
    stream_id: str,
    batch_id: int,
) -> None:
    """Commit the step's changes together with the batch ID, skipping batches that are already committed.

    Spark replays the last batch after a restart, with the same ID and rows.
    """
    with store.revise() as draft:
        if draft.notes.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{store.root} was fed by another stream, or its checkpoint was lost"
            )
        if batch_id > draft.notes.get("batch_id", -1):
            step(draft, batch_df)
            draft.notes.update(stream_id=stream_id, batch_id=batch_id)


def start_table_sink(
    stream: DataFrame, step: BatchStep, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that applies `step` to each micro-batch, resuming from the checkpoint in `table_dir`.

    `every` is the trigger interval, such as '5 minutes'. Without it, the query processes the available data and stops.
    """
    checkpoint_dir = files.join(table_dir, "_checkpoint")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        stream_id = json.loads(
            files.read_text(spark, files.join(checkpoint_dir, "metadata"))
        )["id"]
        apply_batch_once(
            TableStore(spark, table_dir), step, batch_df, stream_id, batch_id
        )

    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
