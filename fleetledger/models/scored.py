"""The result type shared by all model jobs."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetledger.sources.files import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringResult:
    """Predictions with model and baseline evaluation metrics. Metrics are None if there are no held-out rows."""

    rows: DataFrame
    quality: dict[str, float | None]

    def reported(self, model_dir: str) -> DataFrame:
        """Save the quality as `quality.json` in the model's folder, log it and return the predictions."""
        metrics_json = json.dumps(self.quality)
        Folder(self.rows.sparkSession, model_dir).create_text(
            "quality.json", metrics_json
        )
        log.info("Quality of the model in %s: %s", model_dir, metrics_json)
        return self.rows
