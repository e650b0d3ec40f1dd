"""Reference SQL statements for validating job output on a second engine, DuckDB.

Each `.sql` file is stored next to the job it describes. It reads the raw tables by name and may
reference any source or other statement as a table. No job depends on this module.
"""

import re
from functools import cache
from pathlib import Path

from tillmark.functions.keys import NULL_PLACEHOLDER
from tillmark.sources.schemas import SHARED_TABLES

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_OFFSET_PATTERN = r"[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00"
_SUM_MICROS_SQL = "(sum(CAST(@ AS DECIMAL(28, 6))) * 1000000)::HUGEINT::DOUBLE"

# SQL macros, where `@` is the placeholder for the column argument. `units` is a sum in millionths.
_MACROS = {
    "exact": "CAST(@ AS DECIMAL(28, 6))",
    "units": f"ifnull({_SUM_MICROS_SQL}, 0)",
    "total": f"ifnull({_SUM_MICROS_SQL} / 1e6, 0)",
    "mean": f"({_SUM_MICROS_SQL} / (count(@) * 1e6))",
    "without_dust": "if(abs(@) < 0.00005, 0, @)::DOUBLE",
    "key_part": f"ifnull(@::VARCHAR, '{NULL_PLACEHOLDER}')",
    "read_bigint": "CASE WHEN regexp_full_match(@, ' *[+-]?[0-9]+ *') THEN TRY_CAST(@ AS BIGINT) END",
    "read_double": (
        r"CASE WHEN regexp_full_match(@, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
        " AND isfinite(TRY_CAST(@ AS DOUBLE)) THEN TRY_CAST(@ AS DOUBLE) END"
    ),
    "read_date": (
        f"CASE WHEN regexp_full_match(@, ' *{_DATE_PATTERN} *') AND trim(@) >= '0001' THEN TRY_CAST(@ AS DATE) END"
    ),
    "read_timestamp": (
        f"CASE WHEN regexp_full_match(@, ' *{_DATE_PATTERN}({_TIME_PATTERN}(Z| UTC|{_OFFSET_PATTERN})?)? *') AND trim(@) >= '0001'"
        f" THEN TRY_CAST(regexp_extract(@, '{_DATE_PATTERN}({_TIME_PATTERN})?') AS TIMESTAMP)"
        f" - coalesce(TRY_CAST(ltrim(regexp_extract(@, '({_OFFSET_PATTERN}) *$', 1), '+') || ':00' AS INTERVAL),"
        " INTERVAL 0 HOUR) END"
    ),
}
_MACRO_CALL_RE = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)")
_TABLE_REF_RE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
# `nested(name)` inlines a statement as a subquery, so its table names resolve in the enclosing scope.
_NESTED_CALL_RE = re.compile(r"\bnested\((\w+)\)")


def render_statement(name: str, folder: Path | None = None) -> str:
    """Render the named statement as a self-contained query. `folder` may supply additional `.sql` files."""
    sql_by_name = {
        source: f"SELECT {', '.join(columns)} FROM {table} WHERE source_name = '{source}'"
        for table, source_columns in SHARED_TABLES.items()
        for source, columns in source_columns.items()
    }
    sql_by_name |= statements_in(Path(__file__).parent) | (
        statements_in(folder) if folder else {}
    )
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _TABLE_REF_RE.findall(sql_by_name[cte_name]):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql_by_name[cte_name]})"

    add_cte(name)
    query = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
    query = _MACRO_CALL_RE.sub(
        lambda match: _MACROS[match[1]].replace("@", match[2]), query
    )
    return _NESTED_CALL_RE.sub(
        lambda match: f"({render_statement(match[1], folder)})", query
    )


@cache
def statements_in(folder: Path) -> dict[str, str]:
    """Return the contents of every `.sql` file under `folder`, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.rglob("*.sql"))
    }
