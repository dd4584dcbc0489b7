"""Write a stream to ``Store`` tables with exactly-once semantics."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from basketline.scratch import materialize
from basketline.sources.folders import list_names
from basketline.sources.store import Store

_CHECKPOINT = "_checkpoint"


def run_available_batches(
    name: str,
    stream: DataFrame,
    target: str | None,
    apply_batch: Callable[[Store, DataFrame], None],
    output_mode: str = "append",
    from_start: bool = False,
) -> Store:
    """Pass all available micro-batches to ``apply_batch`` and return the updated store.

    A batch's writes are committed atomically with its ID. On restart, Spark replays the interrupted
    batch, which is reapplied or, if it was already committed, skipped. With ``from_start``, the
    stream reprocesses all input under a new checkpoint, which replaces the old one once its first
    batch is committed.
    """
    spark = stream.sparkSession
    initial_store = Store(spark, target)
    root = initial_store.root
    if initial_store.progress and name not in initial_store.progress:
        raise ValueError(
            f"{root} belongs to another job; stream {name} needs a folder of its own."
        )
    checkpoint, last_batch_id = initial_store.progress.get(
        _CHECKPOINT, _CHECKPOINT
    ), initial_store.progress.get(name, -1)
    if from_start:
        checkpoint, last_batch_id = f"{_CHECKPOINT}-{uuid.uuid4().hex}", -1
    elif initial_store.progress and checkpoint not in list_names(spark, root):
        raise ValueError(
            f"{root} has lost its checkpoint; rebuild stream {name} in a new folder."
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(spark, root)
        # Materialize first, because a stateful stream only saves state when the batch is computed.
        # This also moves the rows out of the stream's session, which may not split skewed joins.
        materialized_df = materialize(batch, spark)
        if batch_id > last_batch_id:
            apply_batch(store, materialized_df)
            store.progress |= {name: batch_id, _CHECKPOINT: checkpoint}
            store.commit()

    (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{root}/{checkpoint}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return Store(spark, root)
