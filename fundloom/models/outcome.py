"""The result type returned by models."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fundloom.sources.csv import read_csv, write_csv

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions (`answers`) and a small DataFrame of evaluation metrics (`report`)."""

    answers: DataFrame
    report: DataFrame

    def publish_report(self, output_dir: str) -> DataFrame:
        """Write the report as CSV under `output_dir`, log it, and return the predictions."""
        report_path = f"{output_dir}/model_report.csv"
        write_csv(self.report, report_path)
        if _log.isEnabledFor(logging.INFO):
            for row in read_csv(self.report.sparkSession, report_path).collect():
                _log.info("%s: %s", report_path, row.asDict())
        return self.answers
