"""Predict vehicle prices to detect invoices with a misplaced decimal point."""

from datetime import date

from pyspark.sql import DataFrame

from fleetledger.functions.dates import parse_leading_date
from fleetledger.functions.expressions import literal, aggregate_by
from fleetledger.models.median_effects import MedianEffects
from fleetledger.models.scored import ScoringResult
from fleetledger.operators.skew import salted_join
from fleetledger.sources.scratch import materialize

# Price = vehicle model's list price * buyer's price level * supplier's discount, which is additive in log space.
FACTORS = ("mdl_code", "org_id", "vendor_id")
SUSPICIOUS_PRICE_RATIO = 2


def build_price_features(
    headers: DataFrame, master: DataFrame, feed_records: DataFrame
) -> DataFrame:
    """Return each purchase with its invoice date (`day`) and the model code from the vehicle master or feed."""
    model_codes = master.select("vin", "mdl_code").union(
        feed_records.select("vin", "mdl_code")
    )
    vehicles = aggregate_by(model_codes, ["vin"], mdl_code="max(mdl_code)")
    purchases = headers.filter("dealer_invoice_amt > 0").selectExpr(
        "invoice_id",
        "vin",
        "org_id",
        "vendor_id",
        "dealer_invoice_amt",
        f"{parse_leading_date('invoice_date')} AS day",
    )
    return salted_join(purchases, vehicles, ["vin"], "left")


def fit(examples: DataFrame, model_dir: str) -> None:
    """Train on log invoice amounts and save the model to a new directory."""
    MedianEffects.fit(examples, "ln(dealer_invoice_amt)", FACTORS, model_dir)


def predict(examples: DataFrame, model: MedianEffects) -> DataFrame:
    """Return each purchase's `expected_amt` and flag outlier invoice amounts as `suspect`."""
    prediction_expr = "exp(log_price)"
    return model.predict(examples, "log_price").selectExpr(
        "invoice_id",
        "dealer_invoice_amt",
        f"{prediction_expr} AS expected_amt",
        f"dealer_invoice_amt NOT BETWEEN {prediction_expr} / {SUSPICIOUS_PRICE_RATIO} AND {prediction_expr} * {SUSPICIOUS_PRICE_RATIO} AS suspect",
    )


def predict_prices(
    headers: DataFrame,
    master: DataFrame,
    feed_records: DataFrame,
    cutoff: date,
    model_dir: str,
) -> ScoringResult:
    """Train on purchases dated before the cutoff and predict the price of those dated on or after it."""
    examples = materialize(build_price_features(headers, master, feed_records))
    fit(examples.filter(f"day < {literal(cutoff)}"), model_dir)

    model = MedianEffects.load(headers.sparkSession, model_dir)
    predictions = predict(examples.filter(f"day >= {literal(cutoff)}"), model)

    def build_median_error_expr(prediction_expr: str) -> str:
        return (
            f"percentile_approx(abs({prediction_expr} / dealer_invoice_amt - 1), 0.5)"
        )

    metrics = aggregate_by(
        predictions,
        [],
        held_out_rows="count(*)",
        median_relative_error=build_median_error_expr("expected_amt"),
        training_median_error=build_median_error_expr(f"exp(double('{model.centre}'))"),
    )
    return ScoringResult(predictions, metrics.first().asDict())
