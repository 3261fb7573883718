"""Predict invoice payment delays for cash planning."""

from datetime import date

from pyspark.sql import DataFrame

from fleetledger.functions.dates import parse_leading_date
from fleetledger.functions.expressions import literal, aggregate_by
from fleetledger.models.median_effects import MedianEffects
from fleetledger.models.scored import ScoringResult
from fleetledger.sources.scratch import materialize

# The delay is modelled as the supplier's payment term plus an effect for the paying organization.
FACTORS = ("vendor_id", "org_id")


def build_delay_examples(headers: DataFrame) -> DataFrame:
    """Return each invoice with its date (`day`) and, if paid in full, its payment delay (`actual_days`)."""
    invoice_date_expr = parse_leading_date("invoice_date")
    delay_expr = f"IF(payment = 'Y', datediff({parse_leading_date('check_date')}, {invoice_date_expr}), NULL)"
    return headers.selectExpr(
        "invoice_id",
        *FACTORS,
        f"{invoice_date_expr} AS day",
        f"{delay_expr} AS actual_days",
    )


def fit(examples: DataFrame, model_dir: str) -> None:
    """Train on paid invoices and save the model to a new directory."""
    MedianEffects.fit(
        examples.filter("actual_days IS NOT NULL"), "actual_days", FACTORS, model_dir
    )


def predict(examples: DataFrame, model: MedianEffects) -> DataFrame:
    """Return each invoice's `actual_days` and `predicted_days`, clipping negative predictions to zero."""
    return model.predict(examples, "days").selectExpr(
        "invoice_id", "actual_days", "greatest(days, 0) AS predicted_days"
    )


def predict_delays(headers: DataFrame, cutoff: date, model_dir: str) -> ScoringResult:
    """Train on paid invoices dated before the cutoff and predict the delay for invoices dated on or after it."""
    examples = materialize(build_delay_examples(headers))
    fit(examples.filter(f"day < {literal(cutoff)}"), model_dir)

    model = MedianEffects.load(headers.sparkSession, model_dir)
    predictions = predict(examples.filter(f"day >= {literal(cutoff)}"), model)
    metrics = aggregate_by(
        predictions,
        [],
        held_out_rows="count(actual_days)",
        mean_absolute_error="avg(abs(actual_days - predicted_days))",
        training_median_error=f"avg(abs(actual_days - double('{model.centre}')))",
    )
    return ScoringResult(predictions, metrics.first().asDict())
