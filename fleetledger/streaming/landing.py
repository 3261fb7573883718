"""Read landing directories as streams and replay stored tables through them."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.expressions import derive
from fleetledger.sources.files import Folder
from fleetledger.sources.schemas import TABLES, to_ddl
from fleetledger.sources.scratch import new_scratch_path
from fleetledger.sources.store import Store

DELIVERIES = 3


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `<landing_dir>/<table>`, using the table's declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[table])).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing_dir}/{table}")


class Replay:
    """Replays stored tables, unchanged, through a streaming job in several deliveries.

    This backfills a new job's tables from historical data in manageable batches. Rows are
    hash-partitioned across deliveries, so they arrive out of order, like late data.
    """

    def __init__(self, store: Store, *tables: str, deliveries: int = DELIVERIES):
        self.spark = store.spark
        self.tables = tables
        self.deliveries = deliveries
        self._folder = Folder(store.spark, new_scratch_path(store.spark))
        self.landing_dir = f"{self._folder.path}/landing"
        for table in tables:
            source_rows = store.read(table)
            partitioned_rows = derive(
                source_rows, delivery=f"pmod(xxhash64(*), {deliveries})"
            )
            partitioned_rows.write.partitionBy("delivery").parquet(
                f"{self._folder.path}/waiting/{table}"
            )
            self._folder.make(f"landing/{table}")

    def deliver(self, delivery_id: int) -> None:
        """Move one delivery partition of each table into its landing directory."""
        for partition_path in (
            f"{table}/delivery={delivery_id}" for table in self.tables
        ):
            if self._folder.exists(f"waiting/{partition_path}"):
                self._folder.move(
                    f"waiting/{partition_path}", f"landing/{partition_path}"
                )

    def streams(self) -> list[DataFrame]:
        """Return one streaming DataFrame per table, reading from its landing directory."""
        return [
            read_landing(self.spark, self.landing_dir, table) for table in self.tables
        ]

    def run(
        self,
        start_query: Callable[..., StreamingQuery],
        delivery_ids: Iterable[int] | None = None,
    ) -> None:
        """Land each delivery (default: all), then resume the job with `start_query(*streams)` and await termination."""
        for delivery_id in (
            range(self.deliveries) if delivery_ids is None else delivery_ids
        ):
            self.deliver(delivery_id)
            start_query(*self.streams()).awaitTermination()
