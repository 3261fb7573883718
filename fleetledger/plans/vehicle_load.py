"""Load pending feed files from the raw feed or typed staging into the vehicle master.

A load first persists the parsed records and a report that pins its `accepted` runs. From those it
writes the new master, the value changes and the remaining staging rows, and only then marks the runs as
`loaded`. Each write is committed under the load's label, so the next start resumes a load interrupted
at any step, with exactly-once semantics.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.expressions import derive, literal, aggregate_by
from fleetledger.operators.skew import lookup_join
from fleetledger.plans.feed_ingest import VEHICLE_STAGING, read_staged_and_quarantined
from fleetledger.sources.schemas import FEED_RUNS
from fleetledger.sources.store import Store
from fleetledger.vehicles.feed import IS_MOVEMENT_FILE, LAYOUT, parse_records
from fleetledger.vehicles.master import to_master_rows, replace_by_key
from fleetledger.vehicles.organizations import with_organization
from fleetledger.vehicles.value_sets import build_queued_changes

RAW_FEED = "vehicle_feed"
LOAD_RECORDS = "vehicle_load_records"
LOAD_REPORT = "vehicle_load_report"
ERROR_TEXT_WIDTH = 2000

# High-water mark column per source, used to separate a load's rows from those that arrived after it began.
_ARRIVAL_ORDER = {RAW_FEED: "record_id", VEHICLE_STAGING: "delivery"}
_ERROR_TEMPLATES = {
    RAW_FEED: "Bad date in %d record(s), first in record %d",
    VEHICLE_STAGING: "%d record(s) in quarantine, first in delivery %d",
}

log = logging.getLogger(__name__)


def filter_by_runs(
    df: DataFrame, run_ids: Sequence[int] | None, column: str = "run_id"
) -> DataFrame:
    """Filter to the given runs, or return all rows if `run_ids` is None."""
    return df if run_ids is None else df.filter(F.col(column).isin(list(run_ids)))


def build_load_label(
    job_time: datetime, run_ids: Sequence[int] | None = None, source: str = RAW_FEED
) -> str:
    """Build the commit label that serves as the idempotency key for a load's writes."""
    return f"load {job_time.isoformat()} {source} {'all' if run_ids is None else sorted(run_ids)}"


class VehicleLoad:
    """A resumable vehicle load. Each step is a no-op if it is already committed."""

    def __init__(self, store: Store, label: str):
        self.store = store
        self.label = label
        _, job_time, self.source, _ = label.split(maxsplit=3)
        self.job_time = datetime.fromisoformat(job_time)
        self._reports = store.table(LOAD_REPORT)
        self._end_label = f"end of {label}"

    @classmethod
    def begin(
        cls,
        store: Store,
        job_time: datetime,
        run_ids: Sequence[int] | None = None,
        source: str = RAW_FEED,
    ) -> "VehicleLoad":
        """Finish any interrupted load, then validate the pending runs and record which ones are accepted."""
        for interrupted_load in cls.unfinished(store):
            interrupted_load.finish()
        load = cls(store, build_load_label(job_time, run_ids, source))
        if not load._reports.has(load.label):
            pending = filter_by_runs(load._waiting_records(), run_ids)
            store.table(LOAD_RECORDS).replace(
                lookup_join(pending, store.read("feed_runs"), ["run_id"], "left_semi")
            )
            load._reports.upsert(load._validate(), ["run_id"], load.label)
        return load

    @classmethod
    def unfinished(cls, store: Store) -> list["VehicleLoad"]:
        """Return the loads that started but never recorded completion."""
        labels = (commit.label or "" for commit in store.table(LOAD_REPORT).history())
        started_loads = (
            cls(store, label) for label in labels if label.startswith("load ")
        )
        return [load for load in started_loads if not load.is_finished()]

    def is_finished(self) -> bool:
        """Return whether all of the load's writes are committed."""
        return self._reports.has(self._end_label)

    def report(self) -> DataFrame:
        """Return each run's record count, outcome, error text and countries without a usable lookup value."""
        return self._reports.written_by(
            self._end_label if self.is_finished() else self.label
        )

    def loaded_runs(self) -> DataFrame:
        """Return the runs accepted by this load, with the `feed_runs` schema."""
        return self._accepted().selectExpr(*FEED_RUNS)

    def value_changes(self) -> DataFrame:
        """Return the value changes queued by this load."""
        return self.store.table("value_changes").written_by(self.label)

    def publish_master(self) -> None:
        """Upsert the vehicles from the accepted runs into the master.

        Loaded rows keep their run's `received_at`, so an older file loaded late does not overwrite newer rows.
        """
        new_rows = to_master_rows(
            self._records(self.loaded_runs()),
            self.store.read("lookup_values"),
            self.job_time,
        )
        master = self.store.table("vehicle_master")
        master.replace(replace_by_key(master.read(), new_rows), self.label)

    def queue_value_changes(self) -> None:
        """Queue ledger additions and removals for the vehicles in the accepted movement files."""
        records = self._records(
            self.loaded_runs().filter(IS_MOVEMENT_FILE)
        ).withColumnRenamed("arrival", "record_id")
        self.store.table("value_changes").append(
            build_queued_changes(records, self.job_time), self.label
        )

    def clear_staging(self) -> None:
        """Remove loaded records from staging, keeping failed, unlisted and unselected runs and later arrivals."""
        staging = self.store.table(self.source)
        if staging.exists():
            pending = staging.read()
            joined = lookup_join(
                pending,
                self._accepted().select("run_id", "last_arrival"),
                ["run_id"],
                "left",
            )
            remaining = joined.filter(
                f"({_ARRIVAL_ORDER[self.source]} <= last_arrival) IS NOT TRUE"
            )
            partition_by = None if self.source == RAW_FEED else "run_id"
            staging.replace(
                remaining.select(*pending.columns), self.label, partition_by
            )

    def finish(self) -> None:
        """Run the remaining steps. On failure, all accepted runs are marked `interrupted` until a retry succeeds."""
        steps = {
            "vehicle_master": self.publish_master,
            "value_changes": self.queue_value_changes,
            self.source: self.clear_staging,
        }
        for table, step in steps.items():
            if not self.is_finished() and not self.store.table(table).has(self.label):
                try:
                    step()
                except Exception as error:
                    message = f"Writing {table} failed: {type(error).__name__}: {error}"
                    self._report_outcome(
                        "interrupted", literal(message[:ERROR_TEXT_WIDTH])
                    )
                    raise
        self._report_outcome("loaded", "NULL", self._end_label)

    def totals(self) -> DataFrame:
        """Count each run's rows in the stored master, value change queue and staging tables."""
        added = self.store.read("vehicle_master").filter(
            f"creation_date = {literal(self.job_time)}"
        )
        combined = (
            added.selectExpr("run_id", "'master' AS place")
            .union(self.value_changes().selectExpr("batch_id", "'queue'"))
            .union(self.store.read(self.source).selectExpr("run_id", "'staging'"))
            .unionByName(
                self.report().select("run_id", "outcome"), allowMissingColumns=True
            )
        )
        run_totals = aggregate_by(
            combined,
            ["run_id"],
            outcome="max(outcome)",
            master_rows="count_if(place = 'master')",
            value_rows="count_if(place = 'queue')",
            staged_rows="count_if(place = 'staging')",
        )
        return run_totals.filter("outcome IS NOT NULL")

    def _waiting_records(self) -> DataFrame:
        if self.source == RAW_FEED:
            df = parse_records(self.store.read(RAW_FEED))
            error_column = "bad_field"
        else:
            df = read_staged_and_quarantined(self.store)
            error_column = "reason"
        return df.selectExpr(
            "run_id",
            f"{_ARRIVAL_ORDER[self.source]} AS arrival",
            *LAYOUT,
            f"{error_column} AS fault",
        )

    def _records(self, runs: DataFrame) -> DataFrame:
        return lookup_join(self.store.read(LOAD_RECORDS), runs, ["run_id"])

    def _accepted(self) -> DataFrame:
        return self._reports.written_by(self.label).filter("outcome = 'accepted'")

    def _validate(self) -> DataFrame:
        """Return one validation result per pending run. A single invalid record fails the whole file."""
        country_stats = aggregate_by(
            self._records(self.store.read("feed_runs")),
            [*FEED_RUNS, "country"],
            records="count(*)",
            last_arrival="max(arrival)",
            bad_records="count(fault)",
            first_bad="min(arrival) FILTER (WHERE fault IS NOT NULL)",
        )
        error_expr = f"format_string('{_ERROR_TEMPLATES[self.source]}', sum(bad_records), min(first_bad))"
        return aggregate_by(
            with_organization(country_stats, self.store.read("lookup_values")),
            list(FEED_RUNS),
            records="sum(records)",
            last_arrival="max(last_arrival)",
            outcome="IF(sum(bad_records) = 0, 'accepted', 'failed')",
            error_text=f"IF(sum(bad_records) = 0, NULL, {error_expr})",
            unmapped_countries="sort_array(collect_set(country) FILTER (WHERE lookup_rows <> 1))",
        )

    def _report_outcome(
        self, outcome: str, error_expr: str, label: str | None = None
    ) -> None:
        report = derive(
            self._reports.written_by(self.label),
            outcome=f"IF(outcome = 'accepted', '{outcome}', outcome)",
            error_text=f"IF(outcome = 'accepted', {error_expr}, error_text)",
        )
        self._reports.upsert(report, ["run_id"], label)


def load_vehicles(
    store: Store,
    job_time: datetime,
    run_ids: Sequence[int] | None = None,
    source: str = RAW_FEED,
) -> VehicleLoad:
    """Finish any interrupted load, then load the given runs (default: all pending runs in `source`).

    The source is the raw feed or typed VEHICLE_STAGING, where a run with a quarantined record stays
    pending. The arguments identify the load, so repeating a call with the same arguments is a no-op.
    """
    load = VehicleLoad.begin(store, job_time, run_ids, source)
    load.finish()

    countries_expr = (
        "sort_array(array_distinct(flatten(collect_set(unmapped_countries))))"
    )
    failed_count, unmapped_countries = (
        load.report().selectExpr("count_if(outcome = 'failed')", countries_expr).first()
    )
    if failed_count:
        log.warning(
            "%d run(s) hold faulty records and stay in staging; see %s",
            failed_count,
            LOAD_REPORT,
        )
    if unmapped_countries:
        log.warning(
            "Countries without exactly one organization lookup value: %s",
            ", ".join(unmapped_countries),
        )
    return load
