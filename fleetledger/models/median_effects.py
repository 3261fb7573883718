"""An additive model of categorical factors, fitted with medians (Tukey's median polish).

Staged amounts and dates contain large data-entry errors, such as tenfold prices, that would bias a
least-squares fit. The model is stored as one table of effects per factor, so it supports
high-cardinality factors such as supplier.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.expressions import derive, aggregate_by
from fleetledger.operators.skew import lookup_join
from fleetledger.sources.files import Folder

# Pseudo-count that shrinks each level's effect, as if it had this many extra rows with zero effect.
PRIOR_ROWS = 0.25


@dataclass(frozen=True)
class MedianEffects:
    """A fitted model stored in `folder`. Predicts `centre` plus one effect per factor (0 for unseen levels)."""

    folder: str
    centre: float
    factors: tuple[str, ...]

    @classmethod
    def fit(
        cls, examples: DataFrame, target: str, factors: Sequence[str], model_dir: str
    ) -> None:
        """Fit each factor in turn to the residuals and save to a new directory. Repeat a factor to refine it."""
        (intercept,) = examples.selectExpr(
            f"coalesce(percentile_approx(double({target}), 0.5), 0)"
        ).first()
        for step, factor in enumerate(factors):
            fitted = cls(model_dir, intercept, tuple(factors[:step])).predict(
                examples, "fitted"
            )
            shrinkage = f"count(*) / (count(*) + {PRIOR_ROWS}D)"
            levels = derive(
                fitted.filter(f"{factor} IS NOT NULL"), _level=f"string({factor})"
            )
            effects = aggregate_by(
                levels,
                ["_level"],
                _effect=f"percentile_approx({target} - fitted, 0.5) * {shrinkage}",
            )
            effects.write.parquet(f"{model_dir}/effects-{step}")
        Folder(examples.sparkSession, model_dir).create_text(
            "model.json", json.dumps([intercept, list(factors)])
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "MedianEffects":
        """Load the model that `fit` saved to `model_dir`."""
        intercept, factors = json.loads(
            Folder(spark, model_dir).read_text("model.json")
        )
        return cls(model_dir, intercept, tuple(factors))

    def predict(self, examples: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction as `output_column`."""
        predictions = derive(examples, **{output_column: f"double('{self.centre}')"})
        for step, factor in enumerate(self.factors):
            reader = examples.sparkSession.read.schema("_level string, _effect double")
            effects = reader.parquet(f"{self.folder}/effects-{step}")
            predictions = lookup_join(
                derive(predictions, _level=f"string({factor})"),
                effects,
                ["_level"],
                "left",
            )
            predictions = derive(
                predictions,
                **{output_column: f"{output_column} + coalesce(_effect, 0)"},
            ).drop("_level", "_effect")
        return predictions
