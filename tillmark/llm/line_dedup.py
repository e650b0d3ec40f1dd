"""Remove exact and near-duplicate lines by edit distance, using only built-in Spark functions.

Near duplicates are found with a segment-partition join (Li, Deng, Wang and Feng, "Pass-Join", 2011). Each
line is split into `max_edits + 1` segments, so at least one segment is unchanged by the edits. Lines are
indexed by segment and length, and each line probes the index with the few substrings that could be an
unchanged segment of a line of similar length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.corpus import Corpus, let, text_or_empty
from tillmark.llm.edit_distance import (
    BIGRAMS_PER_EDIT,
    bigram_parity_sketch,
    within_edit_distance,
)
from tillmark.llm.exact_dedup import hash_128
from tillmark.operators.frames import get_shuffle_partitions, union_all
from tillmark.operators.joins import with_group_aggregates
from tillmark.storage.workspace import ScratchSpace

_LINE_KEY = ["doc_id", "line_no"]

# Below this many lines per segment key, direct verification is cheaper than computing sketches.
_SKETCH_THRESHOLD = 8

# Window radii for hot keys: each line is compared with the earliest line within this many rows on either side.
_NEIGHBOUR_OFFSETS = (2, 8, 32)


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 32, block_size: int = 256
) -> DataFrame:
    """Remove from `text` each line that matches an earlier line exactly or within `max_edits` edits.

    Lines are split on line feeds and ordered by `doc_id` and position, so the first occurrence is kept.
    An earlier line counts as a match even if it is itself removed. Two edits can turn a short line into an
    unrelated one, so lines under `min_chars` characters must match exactly. Blank lines are always kept.

    Adds `n_lines`, `removed_lines` (zero-based positions) and `n_near`, the number of removed lines with
    no earlier exact duplicate. Null text becomes an empty string. Rows with the same id count as one
    document, and rows with a null id keep all their lines. Empty input gives empty output, and existing
    columns with the same names as the output columns are overwritten.

    Exact duplicates are combined before the first shuffle. For hot segment keys (over `block_size` distinct
    lines), each line is first compared with its neighbours in sorted order, then the group is split by a
    secondary exact-match key. Groups that are still too large are compared in blocks of `block_size` lines,
    in separate tasks. Candidate pairs are never materialised.
    """
    if min_chars < _band_width(max_edits) + max_edits:
        raise ValueError(
            f"lines of {min_chars} characters are too short to be cut for {max_edits} edits"
        )
    corpus = Corpus.of(docs)
    with ScratchSpace() as scratch:
        distinct_lines = scratch.store(
            _first_occurrences(corpus.texts, max_edits, min_chars)
        )
        candidate_keys = scratch.store(
            _find_candidate_keys(
                distinct_lines.select(*_LINE_KEY, F.inline("segments"))
            )
        )
        entries = scratch.store(_with_line_text(candidate_keys, corpus))
        is_hot_key = F.col("crowd") > block_size
        neighbour_matches = scratch.store(
            _match_sorted_neighbours(entries.where(is_hot_key), max_edits, scratch)
        )
        hot_entries = entries.where(is_hot_key).join(
            neighbour_matches.withColumn("settled", F.lit(True)), _LINE_KEY, "left"
        )
        candidates = union_all(
            [
                entries.where(~is_hot_key),
                _partition_by_alphabet(hot_entries, max_edits, scratch),
            ]
        )
        near_duplicates = neighbour_matches.union(
            _find_near_duplicates(candidates, max_edits, block_size)
        )
        flagged = distinct_lines.select(*_LINE_KEY, F.lit(False).alias("near")).union(
            near_duplicates.withColumn("near", F.lit(True))
        )
        annotations = flagged.groupBy("doc_id").agg(
            F.collect_list(F.when(~F.col("near"), F.col("line_no"))).alias("first"),
            F.collect_set(F.when(F.col("near"), F.col("line_no"))).alias("near"),
        )
        return corpus.annotate(scratch.keep(annotations), _remove_flagged_lines)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _band_width(max_edits: int) -> int:
    """Return the width of the index's length bands, chosen so that a line's matches span at most two bands."""
    return max(4 * max_edits, 1)


def _first_occurrences(texts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return `(doc_id, line_no, segments)` for the first occurrence of each distinct non-blank line."""
    line = F.col("line")
    lines = texts.select(
        "doc_id", F.posexplode(_split_lines()).alias("line_no", "line")
    ).where(~_is_blank(line))
    segments = let(
        F.length(line),
        lambda length: F.when(
            length >= min_chars, _segment_keys(line, length, max_edits)
        ),
    )
    hashed = lines.select(
        hash_128(line).alias("hash"),
        F.struct(*_LINE_KEY, segments.alias("segments")).alias("place"),
    )
    return hashed.groupBy("hash").agg(F.min("place").alias("place")).select("place.*")


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Return a line's `(segment, indexed)` probe keys, where `indexed` marks those that are also index keys.

    Some segment i is unchanged, with at most i edits before it and the remaining edits after it. Its offset
    is therefore measured from the nearer end of the line, and shifts by at most the edits on that side.
    """
    band_width = _band_width(max_edits)

    def get_band(line_length: Column) -> Column:
        return line_length - line_length % band_width

    def build_band_keys(band: Column) -> Column:
        width = (band / (max_edits + 1)).cast("int")
        keys = []
        for edits_before in range(max_edits + 1):
            edits_after = max_edits - edits_before
            start = (
                edits_before * width
                if edits_before <= edits_after
                else length - (edits_after + 1) * width
            )
            for shift in range(
                -min(edits_before, edits_after), min(edits_before, edits_after) + 1
            ):
                segment = F.xxhash64(
                    band, F.lit(edits_before), F.substr(line, start + shift + 1, width)
                )
                is_indexed = band == get_band(length) if shift == 0 else F.lit(False)
                keys.append(
                    F.struct(segment.alias("segment"), is_indexed.alias("indexed"))
                )
        return F.array(*keys)

    bands = F.sequence(
        get_band(length - max_edits), get_band(length + max_edits), F.lit(band_width)
    )
    return F.flatten(F.transform(bands, build_band_keys))


def _find_candidate_keys(keys: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep keys shared by a probe and an indexed line, adding the line count per key as `crowd`."""
    aggregates |= {"crowd": F.count("*"), "listed": F.max("indexed")}
    return with_group_aggregates(
        keys, ["segment"], _LINE_KEY, "crowd > 1 AND listed", **aggregates
    ).drop("listed")


def _with_line_text(candidate_keys: DataFrame, corpus: Corpus) -> DataFrame:
    """Look up the line text for each key, splitting each document only once."""
    keys_by_doc = candidate_keys.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("keys")
    )
    keys_with_text = let(
        _split_lines(),
        lambda lines: F.transform(
            "keys", lambda key: key.withField("line", lines[key["line_no"]])
        ),
    )
    sketch = F.when(
        F.col("crowd") >= _SKETCH_THRESHOLD, bigram_parity_sketch(F.col("line"))
    ).otherwise(0)
    entries = corpus.texts_of(keys_by_doc).select(F.inline(keys_with_text))
    return entries.withColumns({"length": F.length("line"), "sketch": sketch})


def _match_sorted_neighbours(
    hot_entries: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return `(doc_id, line_no)` for lines that match an earlier line nearby in sort order and can skip probing.

    This resolves nearly all lines that differ only in a counter or a date, with a few comparisons each.
    """
    lines = hot_entries.select(*_LINE_KEY, "line").distinct().repartitionByRange("line")
    partitioned = scratch.store(lines.withColumn("slice", F.spark_partition_id()))
    window = Window.partitionBy("slice").orderBy("line")
    line = F.col("line")
    earliest = [
        F.min(F.struct(*_LINE_KEY, line)).over(window.rowsBetween(-radius, radius))
        for radius in _NEIGHBOUR_OFFSETS
    ]
    with_neighbours = partitioned.withColumn(
        "others", F.array_except(F.array(*earliest)["line"], F.array(line))
    )
    return with_neighbours.where(
        F.exists("others", lambda other: within_edit_distance(other, line, max_edits))
    ).select(*_LINE_KEY)


def _partition_by_alphabet(
    hot_entries: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Split hot segment keys by character class to separate templated lines, regardless of where they differ.

    An edit affects at most two characters. With the alphabet partitioned into `2 * max_edits + 1` classes,
    matching lines must therefore have identical character subsequences in at least one class.
    """
    n_classes = 2 * max_edits + 1

    def build_subkeys(chars: Column) -> Column:
        def hash_char_class(class_id: Column) -> Column:
            return F.xxhash64(
                "segment",
                class_id,
                F.filter(chars, lambda char: char % n_classes == class_id),
            )

        return F.transform(F.lit(list(range(n_classes))), hash_char_class)

    subkeys = let(
        F.transform(F.split("line", ""), lambda char: F.ascii(char)), build_subkeys
    )
    rekeyed = scratch.store(
        hot_entries.drop("crowd").withColumn("segment", F.explode(subkeys))
    )
    return scratch.store(
        _find_candidate_keys(rekeyed, unsettled=F.count_if(F.isnull("settled"))).where(
            "unsettled > 0"
        )
    )


def _find_near_duplicates(
    entries: DataFrame, max_edits: int, block_size: int
) -> DataFrame:
    """Return `(doc_id, line_no)` for each line within `max_edits` of an earlier line, possibly more than once."""

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.withColumn(
            salt_col, F.pmod(F.xxhash64(*_LINE_KEY), block_counts[salt_col])
        )
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), block_counts[replica_col] - 1))
        )

    line_counts = {
        "probe_block": F.coalesce("unsettled", "crowd"),
        "index_block": F.col("crowd"),
    }
    block_counts = {
        name: F.ceil(count / block_size) for name, count in line_counts.items()
    }
    join_keys = ["segment", *line_counts]
    probes = salt_and_replicate(
        entries.where("settled IS NULL"), "probe_block", "index_block"
    )
    index = salt_and_replicate(entries.where("indexed"), "index_block", "probe_block")
    # Cost depends on comparisons rather than bytes, so fix the partition count to prevent size-based coalescing.
    later, earlier = (
        df.repartition(get_shuffle_partitions(entries), *join_keys)
        for df in (probes, index)
    )

    # Conditions are evaluated in this order, and the semi join stops at each probe's first match.
    join_conditions = [
        *[F.col(f"later.{name}") == F.col(f"earlier.{name}") for name in join_keys],
        F.expr(
            "earlier.doc_id < later.doc_id OR earlier.doc_id = later.doc_id AND earlier.line_no < later.line_no"
        ),
        F.expr("abs(earlier.length - later.length)") <= max_edits,
        F.expr("bit_count(earlier.sketch ^ later.sketch)")
        <= BIGRAMS_PER_EDIT * max_edits,
        within_edit_distance(F.col("earlier.line"), F.col("later.line"), max_edits),
    ]
    return (
        later.alias("later")
        .join(earlier.alias("earlier").hint("merge"), join_conditions, "left_semi")
        .select(*_LINE_KEY)
    )


def _remove_flagged_lines(note: Column) -> Column:
    first_occurrences, near_duplicates = (
        F.coalesce(note[name], F.array()) for name in ("first", "near")
    )

    def filter_lines(lines: Column) -> Column:
        def build_result(retained_indices: Column) -> Column:
            return F.struct(
                F.array_join(
                    F.transform(retained_indices, lambda i: lines[i]), "\n"
                ).alias("text"),
                F.size(lines).cast("long").alias("n_lines"),
                F.array_except(
                    F.sequence(F.lit(0), F.size(lines) - 1), retained_indices
                ).alias("removed_lines"),
                F.size(near_duplicates).cast("long").alias("n_near"),
            )

        exempt_indices = F.transform(
            lines, lambda line, i: F.when(F.isnull("doc_id") | _is_blank(line), i)
        )
        return let(
            F.sort_array(
                F.concat(
                    F.array_except(first_occurrences, near_duplicates),
                    F.array_compact(exempt_indices),
                )
            ),
            build_result,
        )

    return let(_split_lines(), filter_lines)
