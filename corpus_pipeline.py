"""Turn raw documents into training batches: quality filtering, three levels of deduplication, and packing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the source table directory. Every stage except the
last preserves its input columns, regardless of their names, and recomputes `n_chars` from the text.

Null text is treated as empty, nulls in other columns pass through, and long texts are never truncated.
From the second stage on, rows with the same id are treated as one document, and the lowest id breaks ties. Rows
with a null id are scored and packed, but excluded from deduplication. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm.corpus import quoted, read_table
from tillmark.llm.jaccard_join import group_similar_documents
from tillmark.llm.jobs import pack_documents, with_quality_scores
from tillmark.llm.line_dedup import remove_repeated_lines
from tillmark.llm.passage_dedup import remove_repeated_passages
from tillmark.storage.workspace import ScratchSpace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the source `labels` table."""
    scored_df = with_quality_scores(
        _nest_extra_columns(docs), read_table(spark, sf_dir, "labels")
    )
    return _restore_extra_columns(scored_df.where("predicted = 1"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents that become empty."""
    return _restore_extra_columns(
        remove_repeated_lines(_nest_extra_columns(docs)).where(
            ~_is_emptied_by("removed_lines")
        ),
        docs,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 80% on five-word shingles)."""
    clustered_df = group_similar_documents(
        _nest_extra_columns(docs), shingle_words=5, min_percent=80
    )
    return _restore_extra_columns(clustered_df.where("doc_id <=> component_id"), docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate passages of 200+ bytes (~50 tokens), and drop documents that become empty."""
    deduplicated_df = remove_repeated_passages(_nest_extra_columns(docs), min_bytes=200)
    return _restore_extra_columns(
        deduplicated_df.where(~_is_emptied_by("removed_spans")), docs
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its document id, length bucket and batch position."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", drop_repeated_passages),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source `documents` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchSpace() as scratch:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return scratch.keep(final_stage(spark, docs, sf_dir))


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest pass-through columns in a struct so that operator outputs with the same name cannot overwrite them."""
    extra_columns = [quoted(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*extra_columns).alias("others"))


def _restore_extra_columns(result_df: DataFrame, original_df: DataFrame) -> DataFrame:
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return result_df.select(
        *[
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in original_df.columns
        ]
    )


def _is_emptied_by(removals_column: str) -> Column:
    return (F.size(removals_column) > 0) & ~F.col("text").rlike(r"\S")
