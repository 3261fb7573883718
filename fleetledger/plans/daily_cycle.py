"""The nightly vehicle cycle: load, deduplicate, flag retention, and batch the value changes."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.expressions import literal, aggregate_by
from fleetledger.plans import vehicle_upkeep
from fleetledger.plans.vehicle_load import VehicleLoad, build_load_label, load_vehicles
from fleetledger.sources.store import Store
from fleetledger.vehicles.value_sets import BATCH_SIZE

# Tracks the loads each cycle started or resumed, so a later cycle can find those with pending downstream jobs.
CYCLE_LOADS = "vehicle_cycle_loads"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """The outcome of a job: 'done', 'failed', or 'skipped' because an earlier job failed."""

    job: str
    status: str
    error_text: str | None = None


class DailyCycle:
    """Runs the nightly jobs and any pending work from earlier cycles. A rerun skips completed work."""

    def __init__(self, store: Store, job_time: datetime, batch_size: int = BATCH_SIZE):
        self.store = store
        self.job_time = job_time
        self.batch_size = batch_size
        self.results: list[JobResult] = []
        self._own_load = build_load_label(job_time)

    def run(self) -> "DailyCycle":
        """Run the jobs in order until one fails. Invalid dates in a feed file fail only that file."""
        jobs: dict[str, Callable[[], None]] = {
            "load": self._load_feed,
            "drop_duplicates": self._drop_duplicates,
            "flag_retention": self._flag_retention,
            "batch_values": self._batch_values,
        }
        self.results = []
        for name, job in jobs.items():
            upstream_failed = any(result.status == "failed" for result in self.results)
            self.results.append(
                JobResult(name, "skipped") if upstream_failed else _run_job(name, job)
            )
            log.info("Job %s: %s", name, self.results[-1].status)
        return self

    def raise_on_failure(self) -> "DailyCycle":
        """Raise a RuntimeError if any job failed, for callers that require a successful cycle."""
        for result in self.results:
            if result.status == "failed":
                raise RuntimeError(f"{result.job} failed: {result.error_text}")
        return self

    def totals(self) -> DataFrame:
        """Return control totals per country for the output of a completed cycle."""
        duplicates = self.store.table(vehicle_upkeep.DROPPED_DUPLICATES).written_by(
            self._label("duplicates")
        )
        changes = self.store.table(vehicle_upkeep.VALUE_BATCHES).written_by(
            self._label("batches")
        )
        dfs = [
            self.store.read("vehicle_master").selectExpr(
                "country", "true AS kept", "data_retention_flag"
            ),
            duplicates.selectExpr("country", "false AS kept"),
            changes.select("country", "batch_id", "action", "batch_no"),
        ]
        return aggregate_by(
            reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs),
            ["country"],
            master_rows="count_if(kept)",
            duplicates_dropped="count_if(NOT kept)",
            retained_rows="count_if(data_retention_flag = 'Y')",
            add_values="count_if(action = 'I')",
            remove_values="count_if(action = 'D')",
            batches="count(DISTINCT batch_id, action, batch_no)",
        )

    def _label(self, job_name: str) -> str:
        return f"{job_name} after {self._own_load}"

    def _loads_lacking(self, job_name: str, table_name: str) -> dict[str, VehicleLoad]:
        """Return the finished loads that the job has not committed to its final table, keyed by commit label."""
        loads = (
            VehicleLoad(self.store, write.label)
            for write in self.store.table(CYCLE_LOADS).history()
        )
        committed = {write.label for write in self.store.table(table_name).history()}
        loads_by_label = {f"{job_name} after {load.label}": load for load in loads}
        return {
            label: load
            for label, load in loads_by_label.items()
            if label not in committed and load.is_finished()
        }

    def _load_feed(self) -> None:
        for label in (
            *(load.label for load in VehicleLoad.unfinished(self.store)),
            self._own_load,
        ):
            load_entry = self.store.spark.sql(
                f"SELECT {literal(label)} AS load, {literal(self.job_time)} AS taken_at"
            )
            self.store.table(CYCLE_LOADS).append(load_entry, label)
        load_vehicles(self.store, self.job_time)

    def _drop_duplicates(self) -> None:
        for label, load in self._loads_lacking("duplicates", "vehicle_master").items():
            vehicle_upkeep.drop_duplicates_for_runs(
                self.store, load.loaded_runs(), label
            )

    def _flag_retention(self) -> None:
        vehicle_upkeep.apply_retention_list(self.store, self._label("retention"))

    def _batch_values(self) -> None:
        for label, load in self._loads_lacking(
            "batches", vehicle_upkeep.VALUE_BATCHES
        ).items():
            vehicle_upkeep.publish_batches(
                self.store, load.value_changes(), self.batch_size, label
            )


def _run_job(name: str, job: Callable[[], None]) -> JobResult:
    try:
        job()
    except Exception as error:
        log.exception("Job %s failed", name)
        return JobResult(name, "failed", f"{type(error).__name__}: {error}")
    return JobResult(name, "done")


def run_daily_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    job_time: datetime,
    batch_size: int = BATCH_SIZE,
) -> DailyCycle:
    """Run the cycle on the `input_dir` tables with the changes in `output_dir` applied; outcomes are in `results`."""
    return DailyCycle(Store(spark, input_dir, output_dir), job_time, batch_size).run()
