"""Business rule configuration for each release of the extract."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from fleetledger.functions.expressions import null_safe_isin

FINAL_STATUSES = ("Paid", "Manual")
# Invoices with these statuses have been sent to the ledger.
OUTBOUND_STATUSES = ("Sent", "Paid")


class StatusTransition(NamedTuple):
    """A status change for a valid invoice. None matches a null status; empty `payments` matches any payment."""

    statuses: tuple[str | None, ...]
    payments: tuple[str, ...]
    new_status: str


PAID_ON_ARRIVAL = StatusTransition((None, "N"), ("Y", "P"), "Paid")
SEND_UNPAID = StatusTransition((None,), ("N",), "Sent")
PAY_SENT = StatusTransition(("Sent",), ("Y",), "Paid")
RESEND_PAID = StatusTransition(("Error",), ("Y",), "Sent")


def next_status_expr(
    transitions: Sequence[StatusTransition], status_col: str, payment_col: str
) -> str:
    """Build a SQL expression for the new status of the first matching transition, or null if none matches."""
    branches = (
        f"WHEN {null_safe_isin(status_col, transition.statuses)} AND {null_safe_isin(payment_col, transition.payments) if transition.payments else 'true'} "
        f"THEN '{transition.new_status}'"
        for transition in transitions
    )
    return f"CASE {' '.join(branches)} END"


@dataclass(frozen=True)
class Release:
    """Settings that vary between releases. The defaults are the current rules."""

    name: str
    # Reprocess restaged paid and manual invoices from scratch instead of treating them as final.
    reopens_final: bool = True
    # Whether staging is scoped by region and run. If not, every header is processed with its
    # line rows from all runs, including duplicates.
    knows_runs: bool = True
    # Validate and total line rows for invoices in any status, not only those not yet sent.
    rechecks_sent: bool = False
    moves: tuple[StatusTransition, ...] = (
        PAID_ON_ARRIVAL,
        SEND_UNPAID,
        PAY_SENT,
        RESEND_PAID,
    )
    stores_signed_ic: bool = False
    # Columns from `compute_backfill_candidates`. With no area column, only valid invoices store an area.
    backfill_po: str = "single_po"
    backfill_area: str | None = "single_area"
    checks_completeness: bool = True
    missing_po_text: str = "PO Number Missing"


REPROCESS = Release("reprocess")
STRICT = Release("strict", reopens_final=False)
MAX_BACKFILL = replace(
    STRICT,
    name="max_backfill",
    moves=(
        PAID_ON_ARRIVAL,
        SEND_UNPAID,
        PAY_SENT,
        StatusTransition(("Error",), (), "Sent"),
    ),
    backfill_po="max_po",
    backfill_area="max_area",
    missing_po_text=" PO Number Missing",
)
FULL_PAYMENT_ONLY = replace(
    STRICT,
    name="full_payment_only",
    moves=(
        StatusTransition((None,), ("Y",), "Paid"),
        SEND_UNPAID,
        PAY_SENT,
        RESEND_PAID,
    ),
)
INITIAL = replace(
    STRICT,
    name="initial",
    knows_runs=False,
    rechecks_sent=True,
    moves=(StatusTransition((None,), ("Y", "N"), "Sent"), PAY_SENT, RESEND_PAID),
    stores_signed_ic=True,
    backfill_po="unanimous_po",
    backfill_area=None,
    checks_completeness=False,
)

# Oldest first.
EARLIER_RELEASES = (INITIAL, FULL_PAYMENT_ONLY, STRICT, MAX_BACKFILL)
RELEASES = {release.name: release for release in (*EARLIER_RELEASES, REPROCESS)}
