"""Export exploratory and diagnostic chart data for a plotting tool."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from stallbook.models.evaluation import confusion_matrix, roc_curve
from stallbook.models.linear import DIAGNOSTICS, qq_points
from stallbook.operators import exploration
from stallbook.operators.customers import PROFILE_METRICS
from stallbook.runtime import run_concurrently, materialize


@dataclass(frozen=True)
class ChartFolder:
    """Output directory for one run, with a subdirectory per chart. Existing output is never overwritten."""

    path: str

    @classmethod
    def new(cls, parent_dir: str) -> ChartFolder:
        """Return a unique folder under `parent_dir`, timestamped so that names sort chronologically."""
        return cls(
            f"{parent_dir}/{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        )

    def write_exploration(self, profiles: DataFrame) -> None:
        """Write the linear and log histograms, top countries and correlation matrix."""
        run_concurrently(
            profiles.sparkSession,
            lambda: self._write(
                "histograms_linear", exploration.linear_histograms(profiles)
            ),
            lambda: self._write("histograms_log", exploration.log_histograms(profiles)),
            lambda: self._write("top_countries", exploration.top_countries(profiles)),
            lambda: self.write_correlations(profiles),
        )

    def write_correlations(self, profiles: DataFrame) -> DataFrame:
        """Write the matrix as one CSV file with a header and row labels, and return the pairwise correlations."""
        pairs = materialize(exploration.correlations(profiles, PROFILE_METRICS))
        exploration.correlation_matrix(pairs, PROFILE_METRICS).write.csv(
            f"{self.path}/correlation_matrix", header=True
        )
        return pairs

    def write_diagnostics(
        self, spend_diagnostics: DataFrame, test_predictions: DataFrame
    ) -> None:
        """Write the spend model's residuals and QQ points and the high-value model's ROC curve and confusion matrix."""
        residuals = spend_diagnostics.select("customer_id", *DIAGNOSTICS)
        run_concurrently(
            spend_diagnostics.sparkSession,
            lambda: self._write("spend_residuals", residuals),
            lambda: self._write("spend_qq", qq_points(residuals)),
            lambda: self._write("high_value_roc_curve", roc_curve(test_predictions)),
            lambda: self._write(
                "high_value_confusion", confusion_matrix(test_predictions)
            ),
        )

    def _write(self, chart_name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.path}/{chart_name}")
