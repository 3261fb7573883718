"""Invoice extract jobs: single pass, region by region, or iterated until the state converges.

A pass is not idempotent: a second pass can advance a status again. Every commit therefore has a label
derived from the job time, which makes repeating a call with the same arguments a no-op.
"""

import math
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row

from fleetledger.functions.expressions import derive, literal, aggregate_by
from fleetledger.invoices.checks import IS_OVERLONG, find_overlong_values
from fleetledger.invoices.releases import REPROCESS, STRICT, Release
from fleetledger.invoices.rules import apply_rules, select_state_columns
from fleetledger.invoices.selection import (
    FULL_SCOPE,
    Scope,
    is_selected,
    select_invoices,
)
from fleetledger.invoices.worksheet import (
    EXTRACT_INPUTS,
    build_worksheet,
    build_partial_worksheet,
    select_rule_inputs,
    with_state,
)
from fleetledger.operators.keys import require_unique_key
from fleetledger.operators.skew import get_min_part_rows
from fleetledger.sources.schemas import EXTRACTED_STATE
from fleetledger.sources.scratch import materialize
from fleetledger.sources.store import Store, Write

EXTRACT_REJECTS = "extract_rejects"
PENDING_STATE = "regional_pending_state"
PENDING_REJECTS = "regional_pending_rejects"
STATE_KEY = ["invoice_id"]
# The longest chain of status transitions takes only a few passes; hitting this limit means the rules have a cycle.
MAX_PASSES = 20


@dataclass(frozen=True)
class ExtractPass:
    """A planned, uncommitted extract pass: the worksheet of `accepted` invoices, and the `rejects`."""

    accepted: DataFrame
    rejects: DataFrame
    release: Release
    job_time: datetime

    @classmethod
    def of_worksheet(
        cls, worksheet: DataFrame, release: Release, job_time: datetime
    ) -> "ExtractPass":
        """Materialize the invoices that the release selects and split them into accepted and rejected."""
        selected = materialize(select_invoices(select_rule_inputs(worksheet), release))
        rejects = derive(find_overlong_values(selected), rejected_at=literal(job_time))
        return cls(selected.filter(f"NOT {IS_OVERLONG}"), rejects, release, job_time)

    @classmethod
    def of_store(
        cls,
        store: Store,
        release: Release,
        job_time: datetime,
        scope: Scope = FULL_SCOPE,
        work_list: DataFrame | None = None,
    ) -> "ExtractPass":
        """Plan a pass over the staging tables. Raises on duplicate invoice ids in headers or state."""
        headers, lines, state = map(store.read, EXTRACT_INPUTS)
        require_unique_key("invoice_id", invoice_headers=headers, extract_state=state)
        if work_list is None and scope == FULL_SCOPE:
            return cls.of_worksheet(
                build_worksheet(headers, lines, state, release), release, job_time
            )

        # Filter early so that only the selected invoices' rows are read, sorted and validated.
        candidates = headers
        if work_list is not None:
            candidates = headers.join(
                work_list.select("invoice_id").distinct(), "invoice_id", "left_semi"
            )
        selected = select_invoices(with_state(candidates, state), release, scope)
        keys = selected.selectExpr("invoice_id", "header_run_id AS run_id")
        return cls.of_worksheet(
            build_partial_worksheet(keys, headers, lines, state, release),
            release,
            job_time,
        )

    def advanced(self) -> DataFrame:
        """Apply the rules to the accepted invoices and return the worksheet with their new state."""
        return apply_rules(self.accepted, self.release, self.job_time)

    def publish(self, store: Store, label: str) -> None:
        """Append the rejects and upsert the state. The state is committed last and marks the pass as complete."""
        store.table(EXTRACT_REJECTS).append(self.rejects, label)
        store.table("extract_state").upsert(
            select_state_columns(self.advanced()), STATE_KEY, label
        )


def run_extract(
    store: Store,
    job_time: datetime,
    release: Release = REPROCESS,
    scope: Scope = FULL_SCOPE,
    work_list: DataFrame | None = None,
) -> None:
    """Validate, total and apply the rules to the staged invoices in `scope`, then upsert the extract state.

    A `work_list` with an `invoice_id` column restricts the pass to those invoices.
    """
    label = f"extract {job_time.isoformat()} {release.name} {scope}{'' if work_list is None else ' listed'}"
    if not store.table("extract_state").has(label):
        ExtractPass.of_store(store, release, job_time, scope, work_list).publish(
            store, label
        )


class RegionalExtract:
    """An extract pass that commits one region at a time.

    Line staging has no region column, so computing each region separately would scan it once per region.
    Instead, the pass is computed once and stored as pending rows partitioned by region, from which a
    restart resumes. No other job may modify the state until the pass is finished.
    """

    def __init__(self, store: Store, label: str):
        self.store = store
        self.label = label
        self._state = store.table("extract_state")
        self._rows = store.table(PENDING_STATE).written_by(label)
        self._rejects = store.table(PENDING_REJECTS).written_by(label)

    @classmethod
    def begin(
        cls, store: Store, job_time: datetime, release: Release = REPROCESS
    ) -> "RegionalExtract":
        """Resume the last pass if it is unfinished; otherwise compute the pass for this job time."""
        pending_state = store.table(PENDING_STATE)
        for write in pending_state.history()[-1:]:
            last_pass = cls(store, write.label)
            if last_pass.open_regions():
                return last_pass
        label = f"regional {job_time.isoformat()} {release.name}"
        if not pending_state.has(label):
            extract_pass = ExtractPass.of_store(store, release, job_time)
            store.table(PENDING_REJECTS).replace(
                extract_pass.rejects, label, partition_by="region"
            )
            new_state = extract_pass.advanced().selectExpr(
                *EXTRACTED_STATE, "header_region"
            )
            # The worksheet is evenly partitioned by invoice regardless of region skew, so no shuffle is needed.
            pending_state.replace(
                new_state, label, partition_by="header_region", rebalance=False
            )
        return cls(store, label)

    def open_regions(self) -> list[str | None]:
        """Return the regions that have not been committed yet."""
        committed = {write.label for write in self._state.history()}
        return [
            region
            for region in sorted(self._counts, key=str)
            if self._label(region) not in committed
        ]

    def write_region(self, region: str | None) -> Write:
        """Commit a region's rejects and write its state rows, which are not visible until committed."""
        counts = self._counts[region]
        if counts.rejects:
            rejects = self._rejects.filter(self._rejects.region.eqNullSafe(region))
            self.store.table(EXTRACT_REJECTS).append(rejects, self._label(region))
        df = self._rows.filter(self._rows.header_region.eqNullSafe(region))
        # Pending rows are stored as one file per task; coalesce to avoid small files in the state table.
        num_files = max(
            1, math.ceil(counts.accepted / get_min_part_rows(self.store.spark))
        )
        return self._state.prepare(
            select_state_columns(df).coalesce(num_files),
            "upsert",
            self._label(region),
            key=STATE_KEY,
        )

    def finish(self) -> None:
        """Write and commit the remaining regions sequentially."""
        for region in self.open_regions():
            self._state.commit(self.write_region(region))

    def _label(self, region: str | None) -> str:
        return f"{self.label} {region!r}"

    @cached_property
    def _counts(self) -> dict[str | None, Row]:
        accepted = self._rows.selectExpr("header_region AS region", "false AS rejected")
        invoices = accepted.union(self._rejects.selectExpr("region", "true"))
        counts = aggregate_by(
            invoices,
            ["region"],
            accepted="count_if(NOT rejected)",
            rejects="count_if(rejected)",
        )
        return {row.region: row for row in counts.collect()}


def extract_by_region(
    store: Store, job_time: datetime, release: Release = REPROCESS
) -> None:
    """Run the extract one region at a time. If a pass was interrupted, the next call only finishes that pass."""
    RegionalExtract.begin(store, job_time, release).finish()


def extract_until_stable(
    store: Store, job_time: datetime, release: Release = STRICT
) -> DataFrame:
    """Repeat the extract until a pass changes no status or error, and publish only the converged state.

    Invoices are independent, and an invoice that a pass leaves unchanged has converged. The joins
    therefore run once, and each pass processes only the invoices changed by the previous one. Returns the
    `last_changed_pass` of every processed invoice.
    """
    extract_pass = ExtractPass.of_store(store, release, job_time)
    active = derive(extract_pass.accepted, last_changed_pass="0")
    needs_another_pass = f"(changed AND {is_selected(release)})"
    converged_dfs = []
    for _ in range(MAX_PASSES):
        pass_result = materialize(_run_extract_pass(active, release, job_time))
        converged_dfs.append(pass_result.filter(f"{needs_another_pass} IS NOT TRUE"))
        active = pass_result.filter(needs_another_pass).drop("changed")
        if active.isEmpty():
            break
    else:
        raise RuntimeError(
            f"invoices still change after {MAX_PASSES} passes under the {release.name} rules"
        )

    invoices = reduce(DataFrame.union, converged_dfs)
    label = f"settle {job_time.isoformat()} {release.name}"
    store.table(EXTRACT_REJECTS).append(extract_pass.rejects, label)
    store.table("extract_state").upsert(
        select_state_columns(invoices), STATE_KEY, label
    )
    return invoices.select("invoice_id", "last_changed_pass")


def _run_extract_pass(
    worksheet: DataFrame, release: Release, job_time: datetime
) -> DataFrame:
    """Apply the rules once and add a `changed` flag. Assumes every earlier pass changed each input invoice."""
    tracked_fields = "struct(sent_status, error_flag, error_desc)"
    has_changed = f"NOT (was_stored AND before = {tracked_fields})"
    updated = apply_rules(derive(worksheet, before=tracked_fields), release, job_time)
    flagged = derive(
        updated,
        changed=has_changed,
        last_changed_pass=f"last_changed_pass + int({has_changed})",
        was_stored="true",
    )
    return flagged.selectExpr(*worksheet.columns, "changed")
