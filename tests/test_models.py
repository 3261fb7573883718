"""Tests that each model beats its baseline on held-out data and gives valid predictions without training data."""

import json
import math
from collections import Counter
from datetime import datetime, time, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from fleetledger.models import queries
from fleetledger.models.fleet_additions import (
    forecast_additions,
    training_day_mask,
    extrapolate_daily_totals,
)
from fleetledger.sources.schemas import BUCKET_CODES, read_table
from tests.support import NOW, header, line, get_sample_folder, write_tables

# Maps each model query to a predicate that every output row must satisfy.
ROW_VALIDATORS = {
    queries.predict_bucket_tag: lambda row: row.predicted_tag in BUCKET_CODES
    and 0 <= row.confidence <= 1,
    queries.predict_payment_delay: lambda row: 0 <= row.predicted_days < math.inf,
    queries.predict_invoice_failure: lambda row: 0 <= row.risk <= 1,
    queries.predict_vehicle_price: lambda row: 0 < row.expected_amt < math.inf,
    queries.forecast_fleet_additions: lambda row: 0 <= row.forecast < math.inf,
}


def collect_predictions(spark, query) -> pd.DataFrame:
    return query(spark, get_sample_folder("sf0.01")).toPandas()


def test_bucket_tag_model_beats_majority_class_baseline(spark):
    predictions = collect_predictions(spark, queries.predict_bucket_tag).query(
        "case_kind == 'test'"
    )
    assert (predictions.tag == predictions.predicted_tag).mean() >= max(
        Counter(predictions.tag).values()
    ) / len(predictions) + 0.25


def test_payment_delay_model_beats_constant_baseline(spark):
    predictions = collect_predictions(spark, queries.predict_payment_delay).dropna(
        subset="actual_days"
    )
    mae = (predictions.actual_days - predictions.predicted_days).abs().mean()
    assert (
        mae
        <= 0.8
        * (predictions.actual_days - predictions.actual_days.median()).abs().mean()
    )


def test_invoice_failure_model_meets_auc_threshold(spark):
    predictions = collect_predictions(spark, queries.predict_invoice_failure).query(
        "case_kind == 'test'"
    )
    failed = predictions.failed.astype(bool)
    margins = np.subtract.outer(
        predictions.risk[failed].to_numpy(), predictions.risk[~failed].to_numpy()
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.65


def test_vehicle_price_model_beats_median_baseline(spark):
    predictions = collect_predictions(spark, queries.predict_vehicle_price)
    amounts = predictions.dealer_invoice_amt.astype(float)
    assert (predictions.expected_amt / amounts - 1).abs().median() <= (
        amounts.median() / amounts - 1
    ).abs().median() / 2
    assert predictions.suspect.equals(
        (amounts > 2 * predictions.expected_amt)
        | (amounts < predictions.expected_amt / 2)
    )


def test_forecast_beats_seasonal_naive_baseline(spark, tmp_path):
    changes = read_table(spark, get_sample_folder("sf0.1"), "value_changes")
    forecast_additions(changes, queries.FLEET_ADDITIONS_CUTOFF).reported(str(tmp_path))
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["actual_additions"] >= 1000
    assert metrics["absolute_error"] <= metrics["last_week_error"]


def test_forecast_uses_older_history(spark, tmp_path):
    cutoff = datetime.combine(queries.FLEET_ADDITIONS_CUTOFF, time())
    daily_rows = [
        {
            "country": "FR" if days_ago <= 70 else "NZ",
            "creation_date": cutoff - timedelta(days_ago),
        }
        for days_ago in range(1, 141)
    ]
    changes = [row | {"action": "I", "vs_value": "V"} for row in daily_rows]
    forecasts = queries.forecast_fleet_additions(
        spark, write_tables(tmp_path, value_changes=changes)
    ).collect()
    assert [row.forecast for row in forecasts] == pytest.approx([0.5] * 28)


def test_forecast_is_robust_to_bulk_load_outlier():
    week = [10.0, 12, 9, 11, 14, 2, 0]
    history = np.array(week * 8)
    history[45] = 5000
    assert extrapolate_daily_totals(
        history, training_day_mask(history), 14
    ) == pytest.approx(week * 2)


def test_later_invoices_do_not_leak_into_training(spark, tmp_path):
    training_headers = [
        header(n, invoice_date="2024-01-05", dealer_invoice_amt=Decimal(20_000))
        for n in range(3)
    ]
    outlier_headers = [
        header(n, dealer_invoice_amt=Decimal(200_000)) for n in range(3, 9)
    ]
    predictions = queries.predict_vehicle_price(
        spark,
        write_tables(tmp_path, invoice_headers=training_headers + outlier_headers),
    ).collect()
    assert [(round(row.expected_amt), row.suspect) for row in predictions] == [
        (20_000, True)
    ] * 6


@pytest.mark.parametrize("query", ROW_VALIDATORS, ids=lambda query: query.__name__)
def test_predictions_are_valid_on_edge_case_data(spark, awkward, query):
    predictions = query(spark, awkward).collect()
    assert predictions and all(map(ROW_VALIDATORS[query], predictions))


@pytest.mark.parametrize("query", ROW_VALIDATORS, ids=lambda query: query.__name__)
def test_predictions_are_valid_without_training_rows(spark, tmp_path, query):
    input_dir = write_tables(
        tmp_path,
        invoice_headers=[header(1)],
        invoice_lines=[line(1, creation_date=NOW)],
    )
    predictions = query(spark, input_dir).collect()
    assert len(predictions) == (0 if query is queries.forecast_fleet_additions else 1)
    assert all(map(ROW_VALIDATORS[query], predictions))
