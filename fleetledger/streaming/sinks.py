"""Checkpointed `foreachBatch` sinks that restart without losing or duplicating rows.

Each function calls `handler(batch, label)` for every micro-batch. After a restart, Spark replays the
last batch with the same rows and label, so a handler that commits under that label has exactly-once
semantics. With a trigger `interval` such as '5 minutes' the query keeps running; without one, it
processes the available data and stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.expressions import derive, aggregate_by
from fleetledger.session import unless_set
from fleetledger.sources.store import Store

BatchHandler = Callable[[DataFrame, str], None]

# Without a watermark, state grows with the input, so store it on disk rather than on the heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_append_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes new rows to `handler`, checkpointed in the store under `name`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: handler(batch, f"{name} {batch_id}"))
        .option("checkpointLocation", store.path(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )


def start_update_stream(
    store: Store,
    name: str,
    aggregated_stream: DataFrame,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes an aggregation's updated groups to `handler`, which must commit to table `name`."""

    def handle_idempotently(batch: DataFrame, label: str) -> None:
        if store.table(name).has(label):
            # A replayed batch must still be evaluated so that Spark commits it to the state store.
            batch.write.format("noop").mode("append").save()
        else:
            handler(batch, label)

    return start_append_stream(
        store, name, aggregated_stream, handle_idempotently, interval
    )


def start_deduplicated_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    key_columns: Sequence[str],
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes one row per key to `handler`, in the batch where the key first appears.

    Streaming `dropDuplicates` shuffles every duplicate of a row to the same task, whereas an aggregation
    combines them before the shuffle. A key counts as new while it has appeared in only one batch.
    """
    aggregated_stream = aggregate_by(
        derive(stream, _batch_time="current_timestamp()"),
        key_columns,
        **{
            column: f"first({column})"
            for column in stream.columns
            if column not in key_columns
        },
        _is_new="min(_batch_time) = max(_batch_time)",
    )
    with unless_set(store.spark, ROCKSDB_STATE_CONFIG):
        return start_update_stream(
            store,
            name,
            aggregated_stream.filter("_is_new").select(*stream.columns),
            handler,
            interval,
        )
