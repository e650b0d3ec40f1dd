"""The base transformation shared by all staging models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.sources.conform import conform_to_schema, parse_column
from tillmark.sources.schemas import SOURCE_COLUMNS, text_columns

ORG_ID_RENAME = {"organization_id": "org_id"}


def stage(
    raw: DataFrame,
    source: str,
    renames: Mapping[str, str],
    keep_raw: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select a source's declared columns, parse string-encoded values to their types and apply `renames`.

    `keep_raw` maps columns to aliases that preserve their unparsed values. The result is a projection,
    so it supports predicate pushdown and column pruning, and also works on streaming DataFrames.
    """
    columns = SOURCE_COLUMNS[source]
    raw = conform_to_schema(raw, source, columns)
    parsed_columns = {
        name: parse_column(raw, name, col_type.type)
        for name, col_type in text_columns(columns).items()
    }
    raw_columns = {alias: F.col(name) for name, alias in (keep_raw or {}).items()}
    return raw.withColumns(parsed_columns | raw_columns).withColumnsRenamed(
        dict(renames)
    )
