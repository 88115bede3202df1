"""Run a streaming query against a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgercast.session import configured
from ledgercast.sources.tables import Batch
from ledgercast.sources.warehouse import Warehouse

_ADAPTIVE = "spark.sql.adaptive.enabled"
_PARTITIONS = "spark.sql.shuffle.partitions"
# Deduplication state holds every request id seen, so store it on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream and its micro-batch handler. The checkpoint is stored in the warehouse alongside the output tables."""

    name: str
    stream: DataFrame
    handle: Callable[[DataFrame, Batch], object]
    warehouse: Warehouse

    def start(
        self, trigger_interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Run a micro-batch every ``trigger_interval``, such as "1 minute"; without one, process the backlog and stop.

        The first run permanently fixes ``state_partitions``, which defaults to the session's shuffle partitions.
        The batch handler keeps the session's own shuffle partitions and adaptive query execution, which Spark would
        otherwise disable in a stateful stream.
        """
        spark = self.warehouse.spark
        session_conf = {name: spark.conf.get(name) for name in (_ADAPTIVE, _PARTITIONS)}

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with configured(batch_df.sparkSession, session_conf):
                self.handle(batch_df, Batch(self.name, batch_id))

        writer = (
            self.stream.writeStream.foreachBatch(run_batch)
            .option("checkpointLocation", self.warehouse.path("checkpoints", self.name))
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with configured(
            spark,
            _ROCKSDB_STATE_CONF
            | {_PARTITIONS: str(state_partitions or session_conf[_PARTITIONS])},
        ):
            return writer.start()

    def drain(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()
