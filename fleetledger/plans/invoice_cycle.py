"""The nightly invoice cycle, from restaged payments to the outbound ledger files."""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetledger.invoices.releases import REPROCESS, Release
from fleetledger.plans.invoice_extract import run_extract
from fleetledger.plans.invoice_staging import merge_payment_updates
from fleetledger.plans.outbound import send_changes
from fleetledger.sources.store import Store


def run_invoice_cycle(
    store: Store, job_time: datetime, release: Release = REPROCESS
) -> DataFrame:
    """Merge payments, run the extract, send changed outbound records, and return the files' control totals.

    A rerun with the same job time skips completed work.
    """
    merge_payment_updates(store, f"payments {job_time.isoformat()}")
    run_extract(store, job_time, release)
    return send_changes(store, job_time)
