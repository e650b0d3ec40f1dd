"""Conform a DataFrame to a declared schema and parse columns stored as strings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    LongType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillmark.functions.dates import timestamp_literal
from tillmark.functions.parsing import (
    read_bigint,
    read_date,
    read_double,
    read_timestamp,
)
from tillmark.sources.schemas import ColumnTypes

_TEXT_PARSERS = {
    LongType(): read_bigint,
    DoubleType(): read_double,
    DateType(): read_date,
    TimestampNTZType(): read_timestamp,
}
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def conform_to_schema(df: DataFrame, source: str, columns: ColumnTypes) -> DataFrame:
    """Validate, cast and select the declared columns in order. Extra columns are dropped; strings stay unparsed."""
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in columns if name not in actual_types]
    if missing:
        raise SchemaError(
            f"source {source} lacks the declared column(s) {', '.join(missing)}"
        )

    casts = {}
    for name, expected in columns.items():
        if actual_types[name] == expected.type or (
            expected.as_text and isinstance(actual_types[name], StringType)
        ):
            continue
        if not _is_convertible(actual_types[name], expected.type):
            raise SchemaError(
                f"column {name} of source {source} is {actual_types[name].simpleString()}, "
                f"but is declared as {expected.type.simpleString()}"
            )
        casts[name] = _convert(F.col(name), actual_types[name], expected.type)
    projected = df if list(actual_types) == list(columns) else df.selectExpr(*columns)
    return projected.withColumns(casts) if casts else projected


def parse_column(df: DataFrame, column: str, target_type: DataType) -> Column:
    """Convert a column to `target_type`, parsing strings and casting numeric or temporal values."""
    actual_type = df.schema[column].dataType
    if isinstance(actual_type, StringType):
        return _TEXT_PARSERS[target_type](F.col(column))
    return _convert(F.col(column), actual_type, target_type)


def _is_convertible(actual_type: DataType, target_type: DataType) -> bool:
    type_families = (NumericType, _TEMPORAL_TYPES)
    return isinstance(actual_type, NullType) or any(
        isinstance(actual_type, family) and isinstance(target_type, family)
        for family in type_families
    )


def _convert(value: Column, actual_type: DataType, target_type: DataType) -> Column:
    if isinstance(actual_type, TimestampType):
        value = F.timestamp_add(
            "MICROSECOND", F.unix_micros(value), timestamp_literal(date(1970, 1, 1))
        )
    elif isinstance(actual_type, FractionalType) and isinstance(target_type, LongType):
        value = F.round(value)
    return value.try_cast(target_type)
