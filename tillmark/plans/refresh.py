"""Full, selective and resumed refreshes of stored marts, without data quality gates."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.catalog import (
    MART,
    ORG_SUMMARY,
    Model,
    group_by_dependency_level,
    get_models_by_tag,
)
from tillmark.concurrency import run_concurrently
from tillmark.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from tillmark.marts.tables import mart_table, write_mart, use_stored_inputs
from tillmark.plans.controls import compute_control_totals
from tillmark.sources.reader import Source
from tillmark.storage.journal import CommitLog
from tillmark.storage.tables import StoredTable
from tillmark.storage.workspace import resolve_target
from tillmark.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshRun:
    """A full refresh of a target, logged in that target so that it can be resumed.

    The run ID is committed atomically with each table's data. A table is therefore either fully
    written and marked as complete, or unchanged; its data and metadata are always consistent.
    """

    warehouse: Warehouse
    target: str
    run_id: str

    @classmethod
    def start(cls, warehouse: Warehouse, target: str) -> "RefreshRun":
        """Log a new run that reuses nothing from previous runs."""
        run = cls(warehouse, target, uuid.uuid4().hex)
        run_log = _open_run_log(warehouse.spark, target)
        run_log.append(
            run_log.latest()[0],
            {"id": run.run_id, "inputs": _get_run_parameters(warehouse)},
        )
        return run

    @classmethod
    def resume(cls, warehouse: Warehouse, target: str) -> "RefreshRun":
        """Return the target's latest full run if its source, `as_of` and settings match, or start a new one."""
        record = _open_run_log(warehouse.spark, target).latest()[1]
        if record is None or record["inputs"] != _get_run_parameters(warehouse):
            return cls.start(warehouse, target)
        return cls(warehouse, target, record["id"])

    def table(self, model: Model) -> StoredTable:
        return mart_table(self.warehouse.spark, self.target, model.name)

    def unfinished(self) -> list[Model]:
        return [
            model
            for model in get_models_by_tag(MART)
            if self.table(model).properties().get("run") != self.run_id
        ]

    def build(self, models: Sequence[Model]) -> None:
        """Overwrite the given marts as part of this run."""
        _write_marts(self.warehouse, self.target, models, run=self.run_id)


def refresh_marts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite all seven marts, picking up late-arriving rows, and return their control totals."""
    warehouse = Warehouse(spark, source, as_of, settings)
    run = RefreshRun.start(warehouse, resolve_target(spark, target))
    run.build(get_models_by_tag(MART))
    return compute_control_totals(warehouse, get_models_by_tag(MART))


def refresh_tagged_marts(
    spark: SparkSession,
    source: Source,
    target: str,
    tags: Sequence[str],
    as_of: datetime = DEFAULT_AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite only the marts matching `tags` and return control totals for every mart in the target.

    The org summary uses total tenure as its control total here, which reflects the `as_of` it was built with.
    """
    warehouse = Warehouse(spark, source, as_of, settings)
    selected = [model for model in get_models_by_tag(*tags) if model.layer == MART]
    _write_marts(warehouse, target, selected)

    unselected = _use_stored_marts(
        warehouse,
        target,
        [model for model in get_models_by_tag(MART) if model not in selected],
    )
    stored_models = [
        (
            replace(model, control_column="days_as_customer")
            if model.name == ORG_SUMMARY
            else model
        )
        for model in (*selected, *unselected)
    ]
    is_refreshed = F.col("model").isin([model.name for model in selected])
    control_totals_df = compute_control_totals(warehouse, stored_models)
    return control_totals_df.select(
        "model", is_refreshed.alias("refreshed"), "row_count", "control_total"
    )


def resume_refresh(
    spark: SparkSession,
    source: Source,
    target: str,
    as_of: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Resume the latest full refresh if it was interrupted. Each table is reported as `kept` or `built`.

    Tables overwritten by other jobs in the meantime are rebuilt, so the final state always matches an
    uninterrupted run. `as_of` defaults to the original run's value; a different value forces a full rebuild.
    """
    record = _open_run_log(spark, target).latest()[1]
    as_of = as_of or (
        datetime.fromisoformat(record["inputs"]["as_of"])
        if record
        else datetime.now(UTC)
    )
    warehouse = Warehouse(spark, source, as_of, settings)
    run = RefreshRun.resume(warehouse, target)
    remaining = run.unfinished()
    run.build(remaining)

    reused_models = _use_stored_marts(
        warehouse,
        target,
        [model for model in get_models_by_tag(MART) if model not in remaining],
    )
    for model in reused_models:
        # The run may have been interrupted after committing this table but before updating its views.
        run.table(model).update_views()
    action = F.when(
        F.col("model").isin([model.name for model in reused_models]), "kept"
    ).otherwise("built")
    control_totals_df = compute_control_totals(warehouse, get_models_by_tag(MART))
    return control_totals_df.select(
        "model", action.alias("action"), "row_count", "control_total"
    )


def _write_marts(
    warehouse: Warehouse, target: str, models: Sequence[Model], **properties: str
) -> None:
    """Overwrite the given marts. Upstream marts not in `models` are read from storage."""
    use_stored_inputs(warehouse, models, target)
    for level in group_by_dependency_level(models):
        run_concurrently(
            warehouse.spark,
            lambda model: write_mart(warehouse, model.name, target, **properties),
            level,
        )


def _use_stored_marts(
    warehouse: Warehouse, target: str, models: Sequence[Model]
) -> list[Model]:
    """Point the warehouse at the given marts that exist in `target`, and return those models."""
    stored_models = [
        model
        for model in models
        if mart_table(warehouse.spark, target, model.name).exists()
    ]
    for model in stored_models:
        warehouse[model.name] = mart_table(warehouse.spark, target, model.name).read()
    return stored_models


def _open_run_log(spark: SparkSession, target: str) -> CommitLog:
    return CommitLog(spark, f"{target}/_runs")


def _get_run_parameters(warehouse: Warehouse) -> dict[str, str]:
    return {
        "source": warehouse.sources.location,
        "as_of": warehouse.as_of.isoformat(),
        "settings": repr(warehouse.settings),
    }
