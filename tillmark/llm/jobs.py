"""Jobs that run each operator over a full table with production parameters.

`source` is a directory containing the `documents`, `labels` and `pages` tables. Jobs return per-row results,
with digests in place of large outputs; call the operators directly for the full texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm.byte_bpe import decode_tokens, encode_texts
from tillmark.llm.corpus import read_table, text_bytes
from tillmark.llm.exact_dedup import mark_exact_duplicates, normalised_text
from tillmark.llm.fingerprints import add_fingerprints, fingerprint_to_hex
from tillmark.llm.jaccard_join import group_similar_documents
from tillmark.llm.line_dedup import remove_repeated_lines
from tillmark.llm.packing import pack_batches
from tillmark.llm.passage_dedup import remove_repeated_passages
from tillmark.llm.quality import score_quality, train_quality_model
from tillmark.llm.tasks import read_tokenizer_file
from tillmark.llm.token_counts import count_tokens
from tillmark.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    label_urls,
    train_url_model,
)

# Crawl policy rules, keyed by host (including its subdomains) and path prefix.
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

# Hostname keywords that indicate advertising, adult, gambling or pharmacy spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 1024


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each URL by crawl policy, falling back to a tree model trained on the policy and spam keywords."""
    pages = read_table(spark, source, "pages").select("page_id", "url")
    model = train_url_model(label_urls(pages, URL_RULES, BLOCKED_HOST_WORDS))
    return classify_urls(pages, URL_RULES, model).drop("url")


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines from each document that match an earlier line exactly or within two edits."""
    return remove_repeated_lines(_read_documents(spark, source)).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "n_near",
        "removed_lines",
        "text",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, with a digest of the rest."""
    span_lengths = F.transform(
        "removed_spans", lambda span: span["end"] - span["start"]
    )
    return remove_repeated_passages(
        _read_documents(spark, source), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            span_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
        ).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the 25% holdout set."""
    scored = with_quality_scores(
        _read_documents(spark, source), read_table(spark, source, "labels")
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def similar_document_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents by linking pairs with at least 90% Jaccard similarity on three-word shingles."""
    return group_similar_documents(
        _read_documents(spark, source), shingle_words=3, min_percent=90
    ).drop("text")


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the token limit."""
    with_counts = count_tokens(
        _read_documents(spark, source),
        read_tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return with_counts.select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication after whitespace normalisation."""
    marked = mark_exact_duplicates(
        _read_documents(spark, source).withColumn(
            "text_sha256", F.sha2(normalised_text(), 256)
        )
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_batches(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split all documents into training sequences and assign each a length bucket, batch and slot."""
    return pack_documents(_read_documents(spark, source), tokenizer_dir)


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's Order MinHash fingerprint as a hex string."""
    return add_fingerprints(_read_documents(spark, source)).select(
        "doc_id", fingerprint_to_hex("fingerprint").alias("fingerprint")
    )


def encoding_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    ranks = read_tokenizer_file(ENCODING_RANKS, tokenizer_dir)
    return decode_tokens(
        encode_texts(_read_documents(spark, source), ranks), ranks
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the `(doc_id, quality)` labels outside the 25% holdout set, then score all documents."""
    train_labels = labels.where(~_is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return score_quality(docs, train_quality_model(docs, train_labels))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens in each document and pack the documents into batches."""
    return pack_batches(
        count_tokens(docs, read_tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
