"""Export sent and paid invoices to the ledger as flat files.

Each line is `invoice_id|status|dealer amount|eleven bucket amounts`, with amounts encoded as signed overpunch.
"""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.amounts import (
    decode_overpunch,
    encode_overpunch,
    in_whole_cents,
    total,
)
from fleetledger.functions.expressions import (
    derive,
    literal,
    null_safe_isin,
    aggregate_by,
)
from fleetledger.invoices.releases import OUTBOUND_STATUSES
from fleetledger.sources.files import Folder
from fleetledger.sources.schemas import BUCKETS
from fleetledger.sources.scratch import materialize
from fleetledger.sources.store import Store

OUTBOUND = "outbound"
HELD_INVOICES = "outbound_held"
LAST_SENT = "outbound_last_sent"
SENT_TOTALS = "outbound_totals"
AMOUNT_COLUMNS = ("dealer_invoice_amt", *BUCKETS)
SEPARATOR = "|"

_FILE_KEY = ["region", "sent_status"]


class ControlTotalError(RuntimeError):
    """Raised when the control totals of the outbound files do not match the source invoices."""


def write_files(invoices: DataFrame, path: str) -> None:
    """Write one line per invoice, partitioned by region."""
    fields = ", ".join(
        ["string(invoice_id)", "sent_status", *map(encode_overpunch, AMOUNT_COLUMNS)]
    )
    lines = invoices.selectExpr(f"concat_ws('{SEPARATOR}', {fields}) AS line", "region")
    lines.hint("rebalance", "region").write.partitionBy("region").text(path)


def read_outbound_files(spark: SparkSession, path: str) -> DataFrame:
    """Read invoices from outbound files and decode their amounts. Malformed fields become null."""
    fields = ", ".join(f"{name} string" for name in ("sent_status", *AMOUNT_COLUMNS))
    df = spark.read.schema(f"invoice_id bigint, {fields}, region string").csv(
        path, sep=SEPARATOR
    )
    return derive(df, **{name: decode_overpunch(name) for name in AMOUNT_COLUMNS})


def compute_control_totals(invoices: DataFrame) -> DataFrame:
    """Compute control totals per region and status for reconciliation between sender and receiver."""
    return aggregate_by(
        invoices,
        _FILE_KEY,
        records="count(*)",
        dealer_total=total("dealer_invoice_amt"),
        bucket_total=total(" + ".join(BUCKETS)),
        negative_fields=f"sum({' + '.join(f'int({name} < 0)' for name in AMOUNT_COLUMNS)})",
        whole_records=f"count(invoice_id, {', '.join(AMOUNT_COLUMNS)})",
    )


def verify_files(invoices: DataFrame, path: str) -> DataFrame:
    """Decode the files and return their control totals; raise if they differ from the source invoices' totals."""
    file_totals = compute_control_totals(
        read_outbound_files(invoices.sparkSession, path)
    )
    comparison = materialize(
        file_totals.union(compute_control_totals(invoices))
        .groupBy(*file_totals.columns)
        .count()
    )
    for mismatch in comparison.filter("count <> 2").take(1):
        raise ControlTotalError(
            f"{path} differs for region {mismatch.region}, status {mismatch.sent_status}"
        )
    return comparison.drop("count", "whole_records")


def send_invoices(store: Store, job_time: datetime) -> DataFrame:
    """Write all sent and paid invoices to `outbound/<job time>` and return control totals with a `held` count.

    An invoice with a fraction of a cent cannot be encoded and is held. The directory is moved to its final
    path only after its files are verified, so the ledger never reads partial or incorrect output.
    """
    return _write_outbound_files(store, _read_outbound_invoices(store), job_time)


def send_changes(store: Store, job_time: datetime) -> DataFrame:
    """Like `send_invoices`, but only for invoices whose record or region differs from what this job last sent.

    The change set for a job time is stored before any file is written. If the send is interrupted, the
    next call finishes it first, regardless of its own job time.
    """
    last_sent = store.table(LAST_SENT)
    totals = store.table(SENT_TOTALS)

    def send_if_pending(label: str) -> None:
        if not totals.has(label):
            totals.append(
                _write_outbound_files(
                    store, last_sent.written_by(label), datetime.fromisoformat(label)
                ),
                label,
            )

    for label in [write.label for write in last_sent.history() if write.label][-1:]:
        send_if_pending(label)
    invoices = _read_outbound_invoices(store)
    previous = last_sent.read(empty_as=dict(invoices.dtypes)).selectExpr(
        "invoice_id", "struct(*) AS before"
    )
    changed = invoices.join(previous, "invoice_id", "left").filter(
        f"NOT before <=> struct({', '.join(invoices.columns)})"
    )
    last_sent.upsert(changed.drop("before"), ["invoice_id"], job_time.isoformat())
    send_if_pending(job_time.isoformat())
    return totals.written_by(job_time.isoformat())


def _read_outbound_invoices(store: Store) -> DataFrame:
    invoices = store.read("extract_state").filter(
        null_safe_isin("sent_status", OUTBOUND_STATUSES)
    )
    return invoices.selectExpr(
        "invoice_id",
        *_FILE_KEY,
        *(f"coalesce({name}, 0) AS {name}" for name in AMOUNT_COLUMNS),
    )


def _write_outbound_files(
    store: Store, invoices: DataFrame, job_time: datetime
) -> DataFrame:
    is_encodable = " AND ".join(map(in_whole_cents, AMOUNT_COLUMNS))
    invalid_columns_expr = ", ".join(
        f"IF({in_whole_cents(name)}, NULL, '{name}')" for name in AMOUNT_COLUMNS
    )
    reason_expr = f"'Fraction of a cent in ' || concat_ws(', ', {invalid_columns_expr})"

    label = f"{job_time:%Y%m%dT%H%M%S}"
    held_table = store.table(HELD_INVOICES)
    held_table.append(
        derive(
            invoices.filter(f"NOT ({is_encodable})"),
            reason=reason_expr,
            held_at=literal(job_time),
        ),
        label,
    )

    outbound = Folder(store.spark, store.path(OUTBOUND))
    export_dir = label if outbound.exists(label) else f"_draft-{uuid4().hex}/{label}"
    if export_dir != label:
        write_files(invoices.filter(is_encodable), f"{outbound.path}/{export_dir}")
    totals = verify_files(
        invoices.filter(is_encodable), f"{outbound.path}/{export_dir}"
    )
    if export_dir != label:
        outbound.move(export_dir, label)

    return aggregate_by(
        totals.unionByName(
            held_table.written_by(label).select(*_FILE_KEY, "reason"),
            allowMissingColumns=True,
        ),
        _FILE_KEY,
        held="count(reason)",
        records="coalesce(sum(records), 0)",
        dealer_total=total("dealer_total"),
        bucket_total=total("bucket_total"),
        negative_fields="coalesce(sum(negative_fields), 0)",
    )
