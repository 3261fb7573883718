"""Predict the risk that an invoice ends in error or manual handling, so clerks can prioritize their review."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from fleetledger.functions.expressions import derive, literal, aggregate_by
from fleetledger.invoices.checks import check_headers
from fleetledger.models.scored import ScoringResult
from fleetledger.sources.scratch import materialize

# Some suppliers regularly send invalid invoices, credit notes always require manual handling, and a
# malformed VIN blocks processing.
FEATURES = {
    "supplier": "string(vendor_id)",
    "credit_note": "double(is_credit)",
    "malformed_vin": "double(bad_vin)",
}
NUM_HASHED_FEATURES = 1 << 16
# Prior variance of each coefficient (L2 regularization). Shrinks suppliers with few invoices toward the average.
PRIOR_VARIANCE = 1.0
MAX_ITERATIONS = 25


def fit(settled_invoices: DataFrame, model_dir: str) -> None:
    """Train on invoices with a `failed` label and save the model to a new directory."""
    examples = derive(
        check_headers(settled_invoices), **FEATURES, label="double(failed)"
    )
    counts = aggregate_by(examples, [*FEATURES, "label"], weight="double(count(*))")
    # Add a pseudo-count of 0.5 per label so that both classes are always present.
    priors = settled_invoices.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    training_df = materialize(counts.unionByName(priors, allowMissingColumns=True))

    (total_weight,) = training_df.selectExpr("sum(weight)").first()
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / (PRIOR_VARIANCE * total_weight),
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    estimator.fit(_hash_features(training_df)).save(model_dir)


def predict(invoices: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add `risk`, each invoice's predicted failure probability from 0 to 1."""
    scored = model.transform(
        _hash_features(derive(check_headers(invoices), **FEATURES))
    )
    return scored.select(
        *invoices.columns, vector_to_array("probability")[1].alias("risk")
    )


def score_invoices(
    headers: DataFrame, state: DataFrame, cutoff: datetime, model_dir: str
) -> ScoringResult:
    """Train on settled invoices stored before the cutoff, then score later ones and headers not yet in `state`."""
    input_columns = [
        "invoice_id",
        "invoice_number",
        "vendor_id",
        "vin",
        "dealer_invoice_amt",
    ]
    settled_invoices = state.filter(
        "sent_status IN ('Error', 'Manual', 'Sent', 'Paid')"
    ).selectExpr(
        *input_columns,
        f"IF(creation_date < {literal(cutoff)}, 'training', 'test') AS case_kind",
        "sent_status IN ('Error', 'Manual') AS failed",
    )
    fit(settled_invoices.filter("case_kind = 'training'"), model_dir)

    new_invoices = headers.join(state, "invoice_id", "left_anti").selectExpr(
        *input_columns, "'new' AS case_kind"
    )
    examples = settled_invoices.filter("case_kind = 'test'").unionByName(
        new_invoices, allowMissingColumns=True
    )
    predictions = predict(examples, LogisticRegressionModel.load(model_dir)).select(
        "invoice_id", "case_kind", "failed", "risk"
    )
    return ScoringResult(
        predictions, compute_auc(predictions.filter("case_kind = 'test'"))
    )


def _hash_features(examples: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(examples)


def compute_auc(predictions: DataFrame) -> dict[str, float | None]:
    """Return the row count and ROC AUC, approximated from a histogram of risk scores with bin width 0.001."""
    histogram = aggregate_by(
        predictions,
        ["int(risk * 1000) AS band"],
        bad="count_if(failed)",
        good="count_if(NOT failed)",
    )
    concordant_pairs = positives = negatives = 0
    for risk_bin in sorted(histogram.collect()):
        concordant_pairs += risk_bin.bad * (negatives + risk_bin.good / 2)
        positives = positives + risk_bin.bad
        negatives = negatives + risk_bin.good
    return {
        "held_out_rows": positives + negatives,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }
