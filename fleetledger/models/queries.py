"""Model backtests on a directory of tables. Each saves its model and metrics to a new scratch directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetledger.models.bucket_tag import suggest_tags
from fleetledger.models.fleet_additions import forecast_additions
from fleetledger.models.invoice_failure import score_invoices
from fleetledger.models.payment_delay import predict_delays
from fleetledger.models.vehicle_price import predict_prices
from fleetledger.sources.schemas import read_table, read_tables
from fleetledger.sources.scratch import new_scratch_path
from fleetledger.vehicles.feed import parse_records

# Train/test split cutoff for each backtest.
BUCKET_TAG_CUTOFF = datetime(2024, 5, 1)
PAYMENT_DELAY_CUTOFF = date(2024, 4, 1)
INVOICE_FAILURE_CUTOFF = datetime(2024, 4, 1)
VEHICLE_PRICE_CUTOFF = date(2024, 5, 1)
FLEET_ADDITIONS_CUTOFF = date(2024, 3, 18)


def predict_bucket_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a cost bucket for unmapped lines and held-out mapped lines."""
    lines = read_table(spark, sf_dir, "invoice_lines")
    model_dir = new_scratch_path(spark)
    return suggest_tags(lines, BUCKET_TAG_CUTOFF, model_dir).reported(model_dir)


def predict_payment_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the days from invoice date to payment for each recent invoice."""
    headers = read_table(spark, sf_dir, "invoice_headers")
    model_dir = new_scratch_path(spark)
    return predict_delays(headers, PAYMENT_DELAY_CUTOFF, model_dir).reported(model_dir)


def predict_invoice_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the risk of error or manual handling for new invoices and held-out settled invoices."""
    tables = read_tables(spark, sf_dir, "invoice_headers", "extract_state")
    model_dir = new_scratch_path(spark)
    return score_invoices(*tables, INVOICE_FAILURE_CUTOFF, model_dir).reported(
        model_dir
    )


def predict_vehicle_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the price of each recent purchase and flag outlier invoice amounts."""
    headers, master, feed = read_tables(
        spark, sf_dir, "invoice_headers", "vehicle_master", "vehicle_feed"
    )
    model_dir = new_scratch_path(spark)
    return predict_prices(
        headers, master, parse_records(feed), VEHICLE_PRICE_CUTOFF, model_dir
    ).reported(model_dir)


def forecast_fleet_additions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a two-week forecast of daily vehicle additions per country, along with the actuals."""
    changes = read_table(spark, sf_dir, "value_changes")
    return forecast_additions(changes, FLEET_ADDITIONS_CUTOFF).reported(
        new_scratch_path(spark)
    )
