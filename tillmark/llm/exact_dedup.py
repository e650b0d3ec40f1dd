"""Find documents with the same text, by content hash and then by bytes. It uses only built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.corpus import Corpus, text_or_empty
from tillmark.operators.joins import with_group_aggregates
from tillmark.storage.workspace import ScratchSpace

# Every run of ASCII white space but a lone space, which is the common case and needs no replacing.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D]\s*+|\x20\s++"


def normalised_text() -> Column:
    """The text with each run of ASCII white space as one space."""
    return F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")


def hash_128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def mark_exact_duplicates(
    docs: DataFrame, content_hash: Callable[[Column], Column] = hash_128
) -> DataFrame:
    """Add `keep_id`, the least id with the same normalised text, `group_size` and `kept`.

    Documents are first grouped by hash alone. Those that share a hash are then told apart by their
    bytes, so a collision merges nothing. Both groupings aggregate before they shuffle and are
    salted, so a text may have any number of copies.

    Null and empty texts are copies of each other. Rows with the same id are one document, and a row
    without an id is kept as a group of its own, with a null `keep_id`. An empty table stays empty, and
    columns with the names of results are replaced.
    """
    corpus = Corpus.of(docs)
    with ScratchSpace() as scratch:
        hashes = scratch.store(
            corpus.texts.select("doc_id", content_hash(normalised_text()).alias("hash"))
        )
        suspects = with_group_aggregates(
            hashes, ["hash"], ["doc_id"], "holders > 1", holders=F.count("*")
        )
        contents = corpus.texts_of(suspects).select(
            "doc_id", "hash", normalised_text().alias("content")
        )
        copies = with_group_aggregates(
            scratch.store(contents),
            ["hash", "content"],
            ["doc_id"],
            keep_id=F.min("doc_id"),
            group_size=F.count("*"),
        )
        return corpus.annotate(
            scratch.keep(copies.select("doc_id", "keep_id", "group_size")),
            _build_dedup_result,
        )


def _build_dedup_result(group: Column) -> Column:
    keep_id = F.coalesce(group["keep_id"], "doc_id")
    return F.struct(
        keep_id.alias("keep_id"),
        F.coalesce(group["group_size"], F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
