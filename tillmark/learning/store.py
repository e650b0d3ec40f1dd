"""Persist trained models and their evaluation report in a target directory."""

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillmark.storage.journal import CommitLog
from tillmark.storage.tables import StoredTable

log = logging.getLogger(__name__)


class ModelStore:
    """Versioned model storage at `<target>/<name>`. `save` adds a version; `load` reads the latest committed one."""

    def __init__(self, spark: SparkSession, target: str, name: str):
        self.name = name
        self.path = f"{target}/{name}"
        self.report = StoredTable(spark, f"{self.path}/report")
        self._versions = CommitLog(spark, f"{self.path}/_versions")

    def save(self, model: PipelineModel) -> None:
        version_dir = f"model-{uuid.uuid4().hex}"
        model.save(f"{self.path}/{version_dir}")
        self._versions.append(self._versions.latest()[0], {"folder": version_dir})

    def load(self) -> PipelineModel:
        record = self._versions.latest()[1]
        if record is None:
            raise FileNotFoundError(f"no model has been stored at {self.path}")
        return PipelineModel.load(f"{self.path}/{record['folder']}")

    def save_report(self, report: DataFrame) -> None:
        """Save and log an evaluation report, which should have only a row or two."""
        self.report.replace(report)
        if log.isEnabledFor(logging.INFO):
            for row in self.report.read().collect():
                log.info("%s: %s", self.name, row.asDict())
