"""Helpers for preparing documents as operator input and joining the results back to them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table stored as a `<name>.parquet` file or subdirectory of `directory`."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def quoted(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as field access."""
    return F.col(f"`{name.replace('`', '``')}`")


@dataclass(frozen=True)
class Corpus:
    """Documents with one row per id."""

    rows: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Deduplicate by id, keeping the text that sorts last. Texts are shuffled only if there are duplicate ids."""
        docs_with_id = docs.where("doc_id IS NOT NULL")
        if docs_with_id.selectExpr("count(*) > count(DISTINCT doc_id)").first()[0]:
            deduplicated = docs_with_id.groupBy("doc_id").agg(
                F.max_by(F.struct("*"), text_or_empty()).alias("chosen")
            )
            docs = deduplicated.select("chosen.*").union(docs.where("doc_id IS NULL"))
        return cls(docs)

    @property
    def texts(self) -> DataFrame:
        """The `(doc_id, text)` rows to compare, with null ids dropped and null text replaced by an empty string."""
        return self.rows.where("doc_id IS NOT NULL").select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )

    def texts_of(self, selected_docs: DataFrame) -> DataFrame:
        """Join `text` onto `selected_docs`, which must have at most one row per `doc_id`."""
        return self.texts.join(_disable_broadcast(selected_docs), "doc_id")

    def annotate(
        self, annotations: DataFrame, build_result: Callable[[Column], Column]
    ) -> DataFrame:
        """Return every row with the fields of the struct `build_result(annotation)` added as columns.

        `annotations` must have at most one row per `doc_id`. `annotation` is the matching row as a struct, or null.
        """
        temp_col = "_" * (max(map(len, self.rows.columns)) + 1)
        joined = self.rows.join(
            _disable_broadcast(
                annotations.select("doc_id", F.struct("*").alias(temp_col))
            ),
            "doc_id",
            "left",
        )
        annotated = joined.withColumn(temp_col, build_result(F.col(temp_col)))
        fields = annotated.schema[temp_col].dataType.names
        return annotated.withColumns(
            {field: F.col(temp_col)[field] for field in fields}
        ).drop(temp_col)


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join: per-document tables grow with the corpus and far exceed Spark's file-size estimate."""
    return df.hint("merge")
