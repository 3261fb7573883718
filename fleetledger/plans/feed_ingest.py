"""Ingest fixed-width feed files, either as raw records into the load queue or parsed into typed staging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.expressions import derive, aggregate_by
from fleetledger.operators.ordered import build_ordered_groups, running_row_number
from fleetledger.operators.skew import lookup_join
from fleetledger.sources.deliveries import iter_pending_deliveries
from fleetledger.sources.schemas import VEHICLE_FEED, VEHICLE_MASTER, conform_to_schema
from fleetledger.sources.scratch import materialize
from fleetledger.sources.store import Store
from fleetledger.vehicles.feed import LAYOUT, RECORD_LENGTH, parse_all_records
from fleetledger.vehicles.organizations import with_organization

VEHICLE_STAGING = "vehicle_staging"
FILE_QUARANTINE = "vehicle_file_quarantine"

# Deliveries are numbered as they are staged. Only records that come from the raw queue have a `record_id`.
STAGING_COLUMNS = {
    **{
        name: VEHICLE_MASTER[name]
        for name in (*LAYOUT, "org_id", "file_name", "object_number", "created_by")
    },
    "record_length": "int",
    **dict.fromkeys(("record_id", "delivery", "run_id"), "bigint"),
}
QUARANTINE_COLUMNS = {
    **dict.fromkeys(("vehicle_record", "reason", "bad_field"), "string"),
    **STAGING_COLUMNS,
}

# Quarantine reason for a parsed record joined to its run; null if the record is valid.
QUARANTINE_REASON = """CASE WHEN run_id IS NULL THEN 'no_run'
                            WHEN received_at IS NULL THEN 'unlisted_run'
                            ELSE concat('bad_', bad_field) END"""


def read_feed_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read UTF-8 files from `run_id=<run>` directories as one record per line, including blank lines."""
    run_id_expr = r"try_cast(regexp_extract(_metadata.file_path, r'.*/run_id=([^/]*)/') AS bigint) AS run_id"
    metadata_columns = ("_metadata.file_path", "_metadata.file_block_start")
    return spark.read.text(files).selectExpr(
        run_id_expr, "value AS vehicle_record", *metadata_columns
    )


def queue_feed_files(store: Store, landing_dir: str) -> None:
    """Append records from new files under `landing_dir` to the load queue, assigning ids in file order."""
    feed = store.table("vehicle_feed")
    for _, files, label in iter_pending_deliveries(
        store, "vehicle_feed", landing_dir, "text"
    ):
        (max_id,) = (
            feed.read(empty_as=VEHICLE_FEED)
            .selectExpr("coalesce(max(record_id), 0)")
            .first()
        )
        # The generated id only orders lines within a file block. Materialize it so that a retry cannot change it.
        lines = derive(
            read_feed_files(store.spark, files),
            line="monotonically_increasing_id()",
            delivery="1",
        )
        ordered_lines = build_ordered_groups(
            materialize(lines), ["delivery"], ["file_path", "file_block_start", "line"]
        )
        numbered = (
            ordered_lines.scan(number=running_row_number())
            .derive(record_id=f"{max_id} + number")
            .rows()
        )
        feed.append(conform_to_schema(numbered, VEHICLE_FEED), label)


def ingest_feed_files(store: Store, landing_dir: str) -> None:
    """Stage records from new files under `landing_dir`, partitioned by run, and quarantine invalid records."""
    for _, files, label in iter_pending_deliveries(
        store, VEHICLE_STAGING, landing_dir, "text"
    ):
        _stage(store, read_feed_files(store.spark, files), label)


def stage_waiting_feed(store: Store) -> None:
    """Move queued raw records of runs in `feed_runs` to typed staging or quarantine. Rerun if interrupted."""
    feed, staging, quarantine = map(
        store.table, ("vehicle_feed", VEHICLE_STAGING, FILE_QUARANTINE)
    )
    staging_commits = [
        write for write in feed.history() if (write.label or "").startswith("staging ")
    ]
    label = f"staging {len(staging_commits) + 1}"
    _stage(
        store,
        lookup_join(feed.read(), store.read("feed_runs"), ["run_id"], "left_semi"),
        label,
    )
    staged_ids, quarantined_ids = (
        table.written_by(label).select("record_id") for table in (staging, quarantine)
    )
    feed.replace(
        feed.read().join(staged_ids.union(quarantined_ids), "record_id", "left_anti"),
        label,
    )


def discard_runs(store: Store, run_ids: Sequence[int]) -> None:
    """Delete all queued, staged and quarantined records of corrupt runs so they can be redelivered in new files.

    The quarantine is cleared last because it blocks the rest of a run from being loaded.
    """
    for name, partition_by in (
        ("vehicle_feed", None),
        (VEHICLE_STAGING, "run_id"),
        (FILE_QUARANTINE, None),
    ):
        table = store.table(name)
        if table.exists():
            df = table.read()
            table.replace(
                df.filter(df.run_id.isNull() | ~df.run_id.isin(list(run_ids))),
                partition_by=partition_by,
            )


def _stage(store: Store, feed: DataFrame, label: str) -> None:
    staging = store.table(VEHICLE_STAGING)
    records = derive(
        with_organization(
            parse_all_records(feed, store.read("feed_runs")),
            store.read("lookup_values"),
        ),
        record_length="length(vehicle_record)",
        created_by="invoked_by",
        delivery=str(len(staging.history()) + 1),
        reason=QUARANTINE_REASON,
    )
    store.table(FILE_QUARANTINE).append(
        conform_to_schema(records.filter("reason IS NOT NULL"), QUARANTINE_COLUMNS),
        label,
    )
    staging.append(
        conform_to_schema(records.filter("reason IS NULL"), STAGING_COLUMNS),
        label,
        partition_by="run_id",
    )


def read_staged_and_quarantined(store: Store) -> DataFrame:
    """Return the union of staged and quarantined records. Only quarantined records have a `reason`."""
    staged = store.table(VEHICLE_STAGING).read(empty_as=STAGING_COLUMNS)
    return staged.unionByName(
        store.table(FILE_QUARANTINE).read(empty_as=QUARANTINE_COLUMNS),
        allowMissingColumns=True,
    )


def compute_ingest_totals(store: Store) -> DataFrame:
    """Compute control totals per run and country from the stored staging and quarantine tables."""
    return aggregate_by(
        read_staged_and_quarantined(store),
        ["run_id", "country"],
        staged_rows="count_if(reason IS NULL)",
        quarantined_rows="count(reason)",
        short_rows=f"count_if(record_length < {RECORD_LENGTH})",
        long_rows=f"count_if(record_length > {RECORD_LENGTH})",
        vins="count(DISTINCT IF(reason IS NULL, vin, NULL))",
        last_delivery="max(delivery_date) FILTER (WHERE reason IS NULL)",
    )
