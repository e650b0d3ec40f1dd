"""Persistent, documented catalog views for dashboards and other SQL users."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# The view property that identifies the underlying table or source.
_VIEW_CONTENT_PROPERTY = "tillmark.shows"


@dataclass(frozen=True)
class CatalogView:
    """A view's name, description and optional column comments."""

    name: str
    description: str = ""
    comments: Mapping[str, str] = field(default_factory=dict)

    def define(
        self, spark: SparkSession, columns: Sequence[str], query: str, source_id: str
    ) -> None:
        """Create or replace the view from `query` with the given columns."""
        column_defs = [
            (
                f"{name} COMMENT {_quote_sql_string(self.comments[name])}"
                if name in self.comments
                else name
            )
            for name in columns
        ]
        spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} ({', '.join(column_defs)}) COMMENT {_quote_sql_string(self.description)} "
            f"TBLPROPERTIES ({_quote_sql_string(_VIEW_CONTENT_PROPERTY)} = {_quote_sql_string(source_id)}) AS {query}"
        )

    def still_shows(self, spark: SparkSession, source_id: str) -> bool:
        """Return whether the view still exists and points to `source_id`."""
        exists = spark.catalog.tableExists(self.name)
        return (
            exists
            and dict(spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
                _VIEW_CONTENT_PROPERTY
            )
            == source_id
        )


def projection_as_sql(df: DataFrame, relation: str) -> str:
    """Render a single-table, projection-only DataFrame as a SQL query over `relation`.

    Persistent views require SQL. Having Spark render its own expressions avoids defining each model twice.
    """
    plan_node = df._jdf.queryExecution().analyzed()
    select_lists = []
    while not plan_node.children().isEmpty():
        if plan_node.nodeName() != "Project":
            raise ValueError(
                f"only projections can be written as SQL, not {plan_node.nodeName()}"
            )
        columns = plan_node.projectList().toIndexedSeq()
        select_lists.append(
            ", ".join(columns.apply(i).sql() for i in range(columns.size()))
        )
        plan_node = plan_node.child()
    query = f"SELECT * FROM {relation}"
    for select_list in reversed(select_lists):
        query = f"SELECT {select_list} FROM ({query})"
    return query


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
