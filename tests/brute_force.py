"""Naive pure-Python reference implementation of the extract, used to verify results that have no reference SQL."""

import re
from collections import Counter, defaultdict

from fleetledger.invoices import checks, lines
from fleetledger.invoices.releases import Release
from fleetledger.reports.release_changes import RESULT_COLUMNS
from fleetledger.sources.schemas import BUCKET_CODES, BUCKETS
from tests.support import read_rows

State = dict[int, dict]


def read_stored_state(input_dir: str) -> State:
    rows = read_rows(input_dir, "extract_state")
    return {
        row["invoice_id"]: {name: row[name] for name in RESULT_COLUMNS} for row in rows
    }


def run_reference_extract(
    input_dir: str,
    release: Release,
    state: State | None = None,
    carries_over: bool = False,
) -> State:
    """Return the state after one pass. With `carries_over`, invoices in the same region and run share a context."""
    state = dict(read_stored_state(input_dir) if state is None else state)
    staged = defaultdict(list)
    for row in read_rows(input_dir, "invoice_lines"):
        staged[row["invoice_id"]].append(row)

    stored_regions = {
        row["invoice_id"]: row["region"]
        for row in read_rows(input_dir, "extract_state")
    }
    shared_contexts = defaultdict(dict)
    for header in sorted(
        read_rows(input_dir, "invoice_headers"), key=lambda row: row["invoice_id"]
    ):
        invoice_id = header["invoice_id"]
        rows = _select_lines(header, staged[invoice_id], release)
        if _should_process(header, rows, state.get(invoice_id), release):
            context = (
                shared_contexts[header["region"], header["run_id"]]
                if carries_over
                else {}
            )
            header["stored_elsewhere"] = (
                stored_regions.get(invoice_id, header["region"]) != header["region"]
            )
            state[invoice_id] = _process_invoice(
                header,
                rows,
                staged[invoice_id],
                state.get(invoice_id),
                release,
                context,
            )
    return state


def _select_lines(header: dict, staged: list[dict], release: Release) -> list[dict]:
    def sort_key(row):
        return tuple((row[name] is None, row[name]) for name in lines.LINE_ORDER)

    if release.knows_runs:
        staged = {
            sort_key(row): row
            for row in staged
            if row["run_id"] and row["run_id"] == header["run_id"]
        }.values()
    return sorted(staged, key=sort_key)


def _should_process(
    header: dict, rows: list[dict], stored: dict | None, release: Release
) -> bool:
    status = stored and stored["sent_status"]
    if status in ("Paid", "Manual") and not release.reopens_final:
        return False
    is_retry = status is None and not release.reopens_final
    if release.knows_runs and not (header["region"] and (header["run_id"] or is_retry)):
        return False
    width_checks = [(row, checks.LINE_WIDTHS) for row in rows] + (
        [] if stored else [(header, checks.HEADER_WIDTHS)]
    )
    return all(
        len(row[name] or "") <= width
        for row, widths in width_checks
        for name, width in widths.items()
    )


def _scan_lines(header: dict, rows: list[dict], context: dict) -> tuple[str, Counter]:
    """Return the error message and bucket totals, recording the last PO, source and area in `context`."""
    invoice_label = f"Invoice number {header['invoice_number'] or ''}  Organization id {header['org_id'] or ''}"
    companies = [(row["org_id"], row["segment1"]) for row in rows]
    expected_company = next((pair for pair in companies if None not in pair), None)
    error_text, totals, latest_po = "", Counter(), {}
    for row, line_company, prev_line_number in zip(
        rows, companies, [0] + [row["line_number"] for row in rows]
    ):
        if line_company != expected_company:
            error_text += lines.COMPANY_ERROR_TEXT + invoice_label
        elif row["line_type"] not in (None, "TAX"):
            matched = row["po_distribution_id"] is not None
            po = row["po_header_id" if matched else "conv_po_num"]
            if po is not None and latest_po.get(matched) not in (None, po):
                error_text = invoice_label + (
                    lines.MATCHED_PO_ERROR_TEXT
                    if matched
                    else lines.UNMATCHED_PO_ERROR_TEXT
                )
            latest_po[matched] = po
            error_text = error_text or (
                "" if row["tag"] in BUCKET_CODES else lines.BUCKET_ERROR_TEXT
            )
            discount = (
                None
                if row["line_number"] in (None, prev_line_number)
                else row["discount"]
            )
            totals[row["tag"]] += (row["amount"] or 0) + (discount or 0)
            context |= (
                {"source": row["interface_source_code"]}
                if matched
                else {"po": row["conv_po_num"]}
            )
            context["area"] = row["lookup_code"]
    return error_text[:2000], totals


def _compute_backfill(staged: list[dict]) -> dict:
    item_pos = {row["po_segment1"] for row in staged if row["line_type"] == "ITEM"}
    non_null_pos = item_pos - {None}
    areas = {row["lookup_code"] for row in staged} - {None}
    po = max(non_null_pos, default=None)
    area = max(areas, default=None)
    unambiguous = (
        {"single_po": po, "single_area": area}
        if len(non_null_pos) == len(areas) == 1
        else {}
    )
    return {
        "max_po": po,
        "max_area": area,
        "unanimous_po": po if len(item_pos) == 1 else None,
    } | unambiguous


def _process_invoice(
    header: dict,
    rows: list,
    staged: list,
    stored: dict | None,
    release: Release,
    context: dict,
) -> dict:
    result = dict(stored or dict.fromkeys(RESULT_COLUMNS))
    start_status = (
        None if result["sent_status"] in ("Paid", "Manual") else result["sent_status"]
    )
    payment_fields = {
        "payment_flag": header["payment"],
        "payment_date": header["check_date"],
    }
    if start_status is None:
        result |= (
            {"sent_status": "N", "error_desc": None}
            if stored
            else payment_fields | {"error_flag": "N"}
        )

    updates = _apply_status_rules(header, rows, start_status, release, context)
    result |= updates | (payment_fields if updates.get("sent_status") == "Paid" else {})

    candidates = _compute_backfill(staged)
    result["po_number"] = candidates.get(release.backfill_po) or result["po_number"]
    if release.backfill_area:
        context["area"] = candidates.get(release.backfill_area) or context.get("area")
        result["area_number"] = context["area"] or result["area_number"]

    updated_in_region = (
        start_status is None or "sent_status" in updates
    ) and not header["stored_elsewhere"]
    if (
        release.checks_completeness
        and updated_in_region
        and result["error_flag"] not in (None, "Y")
    ):
        rules = [
            (not rows, checks.NO_LINES_TEXT),
            (
                (result["po_number"] or "0000")[:4] == "0000",
                (result["error_desc"] or "") + release.missing_po_text,
            ),
            (result["area_number"] in (None, "00000"), checks.NO_AREA_TEXT),
        ]
        result |= next(
            (
                {"sent_status": None, "error_desc": error_text}
                for failed, error_text in rules
                if failed
            ),
            {},
        )
    return result


def _apply_status_rules(
    header: dict,
    rows: list[dict],
    start_status: str | None,
    release: Release,
    context: dict,
) -> dict:
    """Return the field updates that result from validation and the payment status."""
    payment = header["payment"]
    is_credit = (header["dealer_invoice_amt"] or 0) < 0
    if payment == "N" and (
        start_status == "Error" or (start_status == "Sent" and not is_credit)
    ):
        return {}
    if is_credit:
        return {
            "sent_status": "Manual",
            "error_flag": "Y",
            "error_desc": checks.CREDIT_NOTE_TEXT,
        }
    if header["vin"] and not re.fullmatch("[A-Za-z0-9 ]{17}", header["vin"]):
        vin_error = (
            f"Invoice number {header['invoice_number'] or ''}{checks.BAD_VIN_TEXT}"
        )
        return {"error_flag": "Y", "error_desc": vin_error}

    should_scan_lines = release.rechecks_sent or start_status in (None, "N", "Error")
    line_error, totals = _scan_lines(header, rows if should_scan_lines else [], context)
    if line_error:
        status = (
            "Manual"
            if payment == "Y" and start_status in (None, "Error", "Sent")
            else "Error"
        )
        return {"sent_status": status, "error_flag": "Y", "error_desc": line_error}

    if start_status in (None, "Sent") or (start_status, payment) == ("Error", "Y"):
        context["code"] = "P" if start_status == "Sent" else "A"
    if (context.get("source") or "").encode().upper() == b"ARIBA":
        context["po"] = (context.get("po") or "")[2:] or None
    updates = {"inv_status_code": context["code"]} if "code" in context else {}
    for transition in reversed(release.moves):
        if start_status in transition.statuses and (
            payment in transition.payments or not transition.payments
        ):
            updates["sent_status"] = transition.new_status
    if should_scan_lines:
        updates |= {bucket: totals[bucket.upper()] for bucket in BUCKETS}
        updates |= {
            "po_number": context.get("po"),
            "area_number": context.get("area") or "00000",
        }
        updates["ic"] = (
            updates["ic"] if release.stores_signed_ic else abs(updates["ic"])
        )
    return updates
