"""Remove duplicate passages using a suffix array built from a prefix-free parse.

The full suffix array of the corpus is never materialized. Suffixes are processed in runs, one per
phrase of the parse, and two runs can contain equal windows only if they share an anchor:

1. Parse every text. Drop runs with a unique anchor, since they contain no duplicates.
2. Deduplicate runs by content, keeping one representative of each. The more repetitive the
   corpus, the more of it is resolved here without sorting any of its bytes.
3. Suffix-sort the distinct runs of each anchor, so that equal windows are adjacent.
4. Split anchors with too many runs into partitions, sort each, then match their distinct windows by hash.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillmark.llm.corpus import Corpus, let, text_bytes
from tillmark.llm.prefix_free import PrefixFreeParser, enumerate_group_items
from tillmark.llm.sieve import Records, Sieve
from tillmark.llm.tasks import Batches, TextBatch, chunk_by_size, map_groups, map_texts
from tillmark.operators.frames import union_all
from tillmark.operators.joins import with_group_aggregates
from tillmark.storage.workspace import ScratchSpace

_RUN_COLUMNS = ["doc_id", "first", "last"]

# Target number of runs per sort (small partitions are sorted together) and of results per output batch.
_RUNS_PER_SORT = 256
_RESULTS_PER_BATCH = 100_000


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, runs_per_partition: int = 256
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs at another position.

    Texts are compared as UTF-8. Occurrences may be in the same document and may overlap, but never span
    documents. All occurrences are removed, including the first, and all are detected on the original input.

    Adds `n_bytes`, `removed_spans` (the zero-based, end-exclusive `(start, end)` of each maximal removed
    span) and `kept_bytes`. `text` is replaced with the kept bytes, minus any character split by a span
    boundary. Texts shorter than `min_bytes` are unchanged and null texts become empty. Rows with the same
    id are treated as one document, and nothing is removed from rows with a null id. Empty input gives
    empty output, and existing columns with the output names are overwritten.

    A task sorts about `runs_per_partition` runs of an anchor at a time, however many documents share it.
    """
    parser = PrefixFreeParser(min_bytes)
    corpus = Corpus.of(docs)
    sieve = Sieve.sized_for(corpus, "key", "content", *_RUN_COLUMNS)
    with ScratchSpace() as scratch:
        parsed = map_texts(
            corpus.texts, partial(_parse_runs, parser, sieve), sieve.schema
        )
        runs = scratch.store(
            _with_duplicate_counts(scratch.store(sieve.repeated(parsed)))
        )
        excerpts = _extract_excerpts(
            _find_candidate_runs(runs, runs_per_partition), corpus, min_bytes
        )
        results = scratch.store(
            map_groups(
                excerpts,
                partial(_sort_partitions, parser, sieve),
                f"{sieve.schema}, settled boolean",
            )
        )

        local_duplicates = results.where("settled").select(
            F.inline(F.arrays_zip(*_RUN_COLUMNS))
        )
        cross_partition_counts = _with_duplicate_counts(
            scratch.store(sieve.repeated(results.where("NOT settled")))
        )
        hash_duplicates = [
            df.where("copies > 1").select(*_RUN_COLUMNS)
            for df in (runs, cross_partition_counts)
        ]
        spans = scratch.keep(
            _merge_spans(union_all([local_duplicates, *hash_duplicates]), min_bytes)
        )
        return corpus.annotate(spans, _remove_spans)


def _parse_runs(
    parser: PrefixFreeParser, sieve: Sieve, portions: Iterable[TextBatch]
) -> Batches:
    def parse_batch(ids: np.ndarray, texts: list[bytes]) -> Records:
        runs = [parser.runs(text) for text in texts]
        key, content, first, last = (
            np.array([run for doc_runs in runs for run in doc_runs], np.uint64)
            .reshape(-1, 4)
            .T
        )
        fields = {"key": key, "content": content, "first": first, "last": last}
        doc_ids = np.repeat(ids, [len(doc_runs) for doc_runs in runs])
        return {name: values.view(np.int64) for name, values in fields.items()} | {
            "doc_id": doc_ids
        }

    return sieve.pack(parse_batch(*batch) for batch in portions)


def _with_duplicate_counts(runs: DataFrame) -> DataFrame:
    """Count runs that match on both hashes (128 bits in total) and flag the first of each group as `leads`."""
    position = F.struct("doc_id", "first")
    counted = with_group_aggregates(
        runs,
        ["key", "content"],
        ["doc_id", "first"],
        copies=F.count("*"),
        leader=F.min(position),
    )
    return counted.withColumn("leads", F.col("leader") == position).drop("leader")


def _find_candidate_runs(runs: DataFrame, runs_per_partition: int) -> DataFrame:
    """Return the distinct runs of each unresolved anchor, with their sort partition in `part`."""
    aggregates = {"crowd": F.count("*"), "fewest": F.min("copies")}
    candidates = with_group_aggregates(
        runs.where("leads"),
        ["key"],
        ["content"],
        "crowd > 1 AND fewest = 1",
        **aggregates,
    )
    num_partitions = F.ceil(F.col("crowd") / runs_per_partition)
    return candidates.select(
        F.xxhash64("key", F.pmod("content", num_partitions)).alias("part"),
        (num_partitions > 1).alias("split"),
        *_RUN_COLUMNS,
    )


def _extract_excerpts(
    candidates: DataFrame, corpus: Corpus, min_bytes: int
) -> DataFrame:
    """Return `(part, split, doc_id, first, excerpt)` per run, where `excerpt` is the bytes its windows cover."""

    def with_excerpt(text: Column, run: Column) -> Column:
        excerpt = F.substr(
            text, run["first"] + 1, run["last"] - run["first"] + min_bytes
        )
        return run.withField("excerpt", excerpt).dropFields("last")

    runs_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("runs")
    )
    excerpts = let(
        text_bytes(),
        lambda text: F.transform("runs", lambda run: with_excerpt(text, run)),
    )
    return corpus.texts_of(runs_by_doc).select(F.inline(excerpts))


def _sort_partitions(
    parser: PrefixFreeParser, sieve: Sieve, parts: Iterable[list[tuple]]
) -> Batches:
    """Yield packed rows of confirmed duplicate runs (`settled`) and of the distinct windows of split anchors."""
    results = (
        _sort_partition_batch(parser, batch)
        for batch in chunk_by_size(parts, len, _RUNS_PER_SORT)
    )
    for chunk in chunk_by_size(
        results,
        lambda result: sum(len(records["doc_id"]) for records in result),
        _RESULTS_PER_BATCH,
    ):
        duplicate_runs, windows = zip(*chunk)
        yield _with_settled_flag(sieve.bundle(duplicate_runs), settled=True)
        yield from (
            _with_settled_flag(packed, settled=False) for packed in sieve.pack(windows)
        )


def _sort_partition_batch(
    parser: PrefixFreeParser, parts: list[list[tuple]]
) -> tuple[Records, Records]:
    _, is_split, doc_ids, run_starts, excerpts = zip(
        *(row for part in parts for row in part)
    )
    order, equals_previous = parser.sort_windows(excerpts)
    run_index, offset = enumerate_group_items(
        [len(excerpt) - parser.length + 1 for excerpt in excerpts]
    )
    doc_id = np.array(doc_ids)[run_index]
    start = np.array(run_starts)[run_index] + offset

    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order] = equals_previous | np.roll(equals_previous, -1)
    is_continuation = is_duplicate & np.roll(is_duplicate, 1) & (offset > 0)
    is_first = is_duplicate & ~is_continuation
    is_last = is_duplicate & ~np.roll(is_continuation, -1)
    duplicate_runs = {
        "doc_id": doc_id[is_first],
        "first": start[is_first],
        "last": start[is_last],
    }

    distinct = np.sort(order[~equals_previous & np.array(is_split)[run_index[order]]])
    positions = zip(run_index[distinct].tolist(), offset[distinct].tolist())
    digests = b"".join(
        xxh3_128_digest(excerpts[index][pos : pos + parser.length])
        for index, pos in positions
    )
    key, content = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    windows = {
        "doc_id": doc_id[distinct],
        "first": start[distinct],
        "last": start[distinct],
    }
    return duplicate_runs, {"key": key, "content": content, **windows}


def _with_settled_flag(packed: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return packed.append_column("settled", pa.repeat(settled, packed.num_rows))


def _merge_spans(duplicate_runs: DataFrame, min_bytes: int) -> DataFrame:
    """Merge runs of duplicate windows into a sorted array of maximal byte spans per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("first", "last")
    previous_end = (
        F.max("last").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
        + min_bytes
    )
    span_id = F.count_if(F.col("first") > F.col("covered_to")).over(doc_window)
    with_span_ids = duplicate_runs.withColumn("covered_to", previous_end).withColumn(
        "span", span_id
    )
    bounds = F.struct(
        F.min("first").alias("start"), (F.max("last") + min_bytes).alias("end")
    )
    spans = with_span_ids.groupBy("doc_id", "span").agg(bounds.alias("bounds"))
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("bounds")).alias("spans")
    )


def _remove_spans(note: Column) -> Column:
    n_bytes = F.length(text_bytes()).cast("long")
    spans = F.coalesce(note["spans"], F.array())
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], n_bytes)

    def concat_kept_segments(text: Column, whole_characters: bool) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _find_character_boundary(text, start, 1)
                end = _find_character_boundary(text, end, -1)
            return F.substr(text, start + 1, end - start).cast("string")

        return F.array_join(F.zip_with(starts, ends, extract_segment), "")

    return F.struct(
        let(text_bytes(), lambda text: concat_kept_segments(text, True)).alias("text"),
        n_bytes.alias("n_bytes"),
        spans.alias("removed_spans"),
        let(text_bytes(), lambda text: concat_kept_segments(text, False))
        .cast("binary")
        .alias("kept_bytes"),
    )


def _find_character_boundary(text: Column, position: Column, direction: int) -> Column:
    """Return the nearest position in the given direction that is not a UTF-8 continuation byte."""
    boundary = position + 3 * direction
    for candidate in (position + 2 * direction, position + direction, position):
        boundary = F.when(
            F.substr(text, candidate + 1, F.lit(1)).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            ),
            boundary,
        ).otherwise(candidate)
    return boundary
