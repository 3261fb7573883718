"""Predict the cost bucket of invoice lines whose tag is missing or unknown."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from fleetledger.functions.expressions import (
    derive,
    literal,
    null_safe_isin,
    aggregate_by,
)
from fleetledger.models.scored import ScoringResult
from fleetledger.sources.schemas import BUCKET_CODES, LINE_BUSINESS_COLUMNS
from fleetledger.sources.scratch import materialize

# Account and sub-account together are the main predictor. Line type and amount magnitude resolve the remaining cases.
FEATURES = {
    "account": "concat_ws('/', segment5, segment6)",
    "kind": "concat_ws('/', line_type, inv_line_type)",
    "magnitude": "concat_ws('/', amount < 0, floor(log2(abs(amount) + 1)))",
}
NUM_HASHED_FEATURES = 1 << 14

_DEDUP_KEY = ["invoice_id", "line_number", "ccid", "amount", "tag"]
_CODES = f"array({', '.join(map(literal, BUCKET_CODES))})"


def build_line_features(lines: DataFrame) -> DataFrame:
    """Return deduplicated non-tax lines with their features and `first_seen` timestamp."""
    cost_lines = lines.filter("line_type <> 'TAX'")
    deduplicated = aggregate_by(
        cost_lines, list(LINE_BUSINESS_COLUMNS), first_seen="min(creation_date)"
    )
    return deduplicated.selectExpr(
        *_DEDUP_KEY,
        "first_seen",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def fit(training_df: DataFrame, model_dir: str) -> None:
    """Train on examples tagged with a valid bucket code and save the model to a new directory.

    Naive Bayes trains in a single pass, and feature hashing keeps the model size independent of the number of accounts.
    """
    counts = aggregate_by(training_df, [*FEATURES, "tag"], weight="double(count(*))")
    # Add one low-weight example per bucket so that all eleven classes are represented.
    priors = training_df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode({_CODES}) AS tag", "0.001D AS weight"
    )
    weighted = counts.unionByName(priors, allowMissingColumns=True)
    labelled = derive(weighted, label=f"double(array_position({_CODES}, tag) - 1)")
    NaiveBayes(weightCol="weight", smoothing=0.01).fit(_hash_features(labelled)).save(
        model_dir
    )


def predict(examples: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Add `predicted_tag` and its predicted probability, `confidence`."""
    scored = model.transform(_hash_features(examples)).withColumn(
        "chances", vector_to_array("probability")
    )
    return scored.selectExpr(
        *examples.columns,
        f"element_at({_CODES}, int(array_position(chances, array_max(chances)))) AS predicted_tag",
        "array_max(chances) AS confidence",
    )


def suggest_tags(lines: DataFrame, cutoff: datetime, model_dir: str) -> ScoringResult:
    """Train on mapped cost lines staged before the cutoff and predict a tag for all other distinct cost lines."""
    split_expr = f"""CASE WHEN NOT {null_safe_isin("tag", BUCKET_CODES)} THEN 'unmapped'
                         WHEN first_seen < {literal(cutoff)} THEN 'training' ELSE 'test' END"""
    examples = materialize(derive(build_line_features(lines), case_kind=split_expr))
    fit(examples.filter("case_kind = 'training'"), model_dir)

    model = NaiveBayesModel.load(model_dir)
    predictions = predict(examples.filter("case_kind <> 'training'"), model)
    majority_tag = BUCKET_CODES[int(model.pi.toArray().argmax())]
    metrics = aggregate_by(
        predictions.filter("case_kind = 'test'"),
        [],
        held_out_rows="count(*)",
        accuracy="avg(int(predicted_tag = tag))",
        commonest_tag_accuracy=f"avg(int(tag = '{majority_tag}'))",
    )
    return ScoringResult(
        predictions.select(*_DEDUP_KEY, "case_kind", "predicted_tag", "confidence"),
        metrics.first().asDict(),
    )


def _hash_features(examples: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(examples)
