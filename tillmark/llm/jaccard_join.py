"""Cluster documents with an exact Jaccard similarity self-join on their word shingles.

1. Deduplicate identical shingle sets and compute the PartEnum signatures of each set.
2. Drop unique signatures, plus as many of each set's most frequent signatures as is safe. This stops
   boilerplate shared by many documents from making them all candidates.
3. Similar sets share many signatures. To limit redundant comparisons, merge the sets of all signatures
   with the same representative (the set with the highest `typical` score) into one canopy.
4. Verify each canopy in blocks, emitting one edge per set instead of every matching pair. Two random
   block assignments connect a large near-duplicate cluster at a cost linear in its size.
5. Run cross-block comparisons only for sets still outside their canopy's largest component. Prune those
   with too many unique shingles to match, such as pages generated from the same template.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillmark.llm.corpus import Corpus, text_bytes
from tillmark.llm.partenum import PartEnum
from tillmark.llm.sieve import Records, Sieve
from tillmark.llm.tasks import Batches, map_groups, map_texts, make_text_udf
from tillmark.operators.graph import connected_components
from tillmark.operators.joins import join_lookup, with_group_aggregates
from tillmark.storage.workspace import ScratchSpace

# A set uses one block slot per this many shingles, which bounds memory per block.
_SHINGLES_PER_SLOT = 1024

_LINKS_PER_BATCH = 10_000

# Skip main/main pairs, which are already connected, and far/far pairs, which cannot match.
_KINDS_TO_COMPARE = {
    "near_main": ("near_stray", "far_stray"),
    "near_stray": ("near_main", "near_stray", "far_main", "far_stray"),
    "far_main": ("near_stray",),
    "far_stray": ("near_main", "near_stray"),
}


def group_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_size: int = 512,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest id in the document's connected component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each document becomes a set of 64-bit
    hashes of its `shingle_words`-word shingles; a shorter document is a single shingle. Two documents
    match if their Jaccard similarity is greater than or equal to `min_percent` percent.

    Null or blank texts match nothing. Rows with the same id count as one document, and rows with a null id
    get null results. Empty input gives empty output, and existing columns with the same names as the output
    columns are overwritten. A task holds at most two blocks of about `block_size` sets, fewer for large sets.
    """
    scheme = PartEnum(shingle_words, min_percent)
    corpus = Corpus.of(docs)
    sieve = Sieve.sized_for(corpus, "key", "doc_id")
    with ScratchSpace() as scratch:
        profiles = scratch.store(_profile_shingle_sets(corpus.texts, scheme))
        digest_groups = with_group_aggregates(
            profiles, ["digest"], ["doc_id"], leader=F.min("doc_id")
        )
        members = scratch.store(
            digest_groups.withColumn(
                "leader", F.expr("if(n_shingles > 0, leader, doc_id)")
            )
        )
        signatures = scratch.store(
            _shared_signatures(
                corpus.texts, members.where("doc_id = leader"), scheme, sieve
            )
        )
        canopies = scratch.store(
            _with_block_counts(scratch.store(_build_canopies(signatures)), block_size)
        )

        shingle_udf = make_text_udf(
            lambda texts: [scheme.shingles(text).tobytes() for text in texts], "binary"
        )
        candidates = corpus.texts_of(canopies.select("doc_id").distinct())
        shingle_sets = scratch.store(
            candidates.select("doc_id", shingle_udf(text_bytes()).alias("shingles"))
        )
        labels = connected_components(
            _link_within_tiles(_assign_initial_tiles(canopies), shingle_sets, scheme)
        )
        clustered = _apply_labels(members, "leader", labels, "component_id")

        if not canopies.where("blocks > 1").isEmpty():
            large_canopies = scratch.store(
                _apply_labels(canopies.where("blocks > 1"), "doc_id", labels, "label")
            )
            remaining_candidates = scratch.store(
                _prune_candidates(large_canopies, shingle_sets, scheme, sieve)
            )
            edges = _link_within_tiles(
                _remaining_tiles(remaining_candidates, block_size), shingle_sets, scheme
            )
            component_edges = _apply_labels(
                _apply_labels(edges, "node", labels, "node"), "root", labels, "root"
            )
            merged_labels = connected_components(component_edges.select("node", "root"))
            clustered = _apply_labels(
                clustered, "component_id", merged_labels, "component_id"
            )

        annotations = scratch.keep(
            clustered.select("doc_id", "n_shingles", "component_id")
        )
        return corpus.annotate(
            annotations, lambda annotation: annotation.dropFields("doc_id")
        )


def _profile_shingle_sets(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Compute each set's size, digest and number of droppable signatures in its even and odd bands."""

    def compute_profile(text: bytes) -> tuple:
        shingles = scheme.shingles(text)
        spare_by_parity = {
            band.number % 2: band.spare for band in scheme.bands(len(shingles))
        }
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            spare_by_parity.get(0),
            spare_by_parity.get(1),
        )

    return_type = (
        "struct<n_shingles: long, digest: binary, spare_even: int, spare_odd: int>"
    )
    profile_udf = make_text_udf(
        lambda batch: [compute_profile(text) for text in batch], return_type
    )
    return texts.select("doc_id", profile_udf(text_bytes()).alias("profile")).select(
        "doc_id", "profile.*"
    )


def _pack_keys(
    contents: DataFrame, extract_keys: Callable[[bytes], np.ndarray], sieve: Sieve
) -> DataFrame:
    """Extract the keys of each `(doc_id, text)` row and pack them as input for `sieve`."""

    def build_records(ids: np.ndarray, texts: list[bytes]) -> Records:
        keys = list(map(extract_keys, texts))
        return {
            "key": np.concatenate(keys),
            "doc_id": np.repeat(ids, [len(doc_keys) for doc_keys in keys]),
        }

    return map_texts(
        contents,
        lambda batches: sieve.pack(starmap(build_records, batches)),
        sieve.schema,
    )


def _shared_signatures(
    texts: DataFrame, distinct_sets: DataFrame, scheme: PartEnum, sieve: Sieve
) -> DataFrame:
    """Return the non-unique signatures of each distinct set, with a `typical` score that grows with their count."""
    signatures = _pack_keys(
        texts, lambda text: scheme.signatures(scheme.shingles(text)), sieve
    )
    shared = sieve.repeated(signatures).join(distinct_sets, "doc_id")
    score = F.shiftleft(F.count("*").over(Window.partitionBy("doc_id")), 32) + F.hash(
        "doc_id"
    )
    n_droppable = F.expr("if(key < 0, spare_odd, spare_even)")
    return shared.select(
        "key",
        "doc_id",
        "n_shingles",
        n_droppable.alias("spare"),
        score.alias("typical"),
    )


def _build_canopies(signatures: DataFrame) -> DataFrame:
    """Return `(canopy, doc_id, n_shingles, places)` rows such that any two matching sets share a canopy.

    Matching sets share more signatures than either one drops. All sets drop signatures in the same
    global order, so both retain their rarest shared signature.
    """
    with_counts = with_group_aggregates(
        signatures,
        ["key"],
        ["doc_id"],
        "holders > 1",
        holders=F.count("*"),
        canopy=F.max("typical"),
    )
    band_window = Window.partitionBy("doc_id", F.col("key") < 0).orderBy(
        F.desc("holders"), "key"
    )
    retained = with_counts.withColumn("rank", F.row_number().over(band_window)).where(
        "rank > spare"
    )
    n_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)
    return retained.select(
        "canopy", "doc_id", "n_shingles", n_slots.alias("places")
    ).distinct()


def _with_block_counts(canopies: DataFrame, block_size: int) -> DataFrame:
    n_blocks = _count_blocks(F.lit(True), block_size)
    return with_group_aggregates(
        canopies, ["canopy"], ["doc_id"], "size > 1", size=F.count("*"), blocks=n_blocks
    )


def _count_blocks(condition: Column, block_size: int) -> Column:
    return F.ceil(F.sum(F.when(condition, F.col("places")).otherwise(0)) / block_size)


def _assign_initial_tiles(canopies: DataFrame) -> DataFrame:
    """Return `(tile, doc_id)`: one tile per small canopy, and two independent hash partitionings of each large one."""
    replicated = canopies.withColumn(
        "deal", F.explode(F.expr("if(blocks > 1, array(0, 1), array(0))"))
    )
    block_id = F.pmod(F.xxhash64("doc_id", "canopy", "deal"), "blocks")
    return replicated.select(
        F.xxhash64("canopy", "deal", block_id).alias("tile"), "doc_id"
    )


def _prune_candidates(
    large_canopies: DataFrame, shingle_sets: DataFrame, scheme: PartEnum, sieve: Sieve
) -> DataFrame:
    """Return the members of large canopies that can still match, each labelled with its `kind`.

    A shingle unique to one member counts as a difference from every other member. A set is dropped if its
    unique shingles exceed the difference budget for a match, is `far` if they use over half, and is `near`
    otherwise. It is `main` if it belongs to its canopy's largest component, and `stray` otherwise.
    """
    contents = shingle_sets.join(large_canopies, "doc_id", "left_semi").toDF(
        "doc_id", "text"
    )
    unique_shingles = sieve.unique(
        _pack_keys(contents, lambda encoded: np.frombuffer(encoded, np.int64), sieve)
    )
    component_sizes = large_canopies.groupBy("canopy", "label").count()
    main_labels = component_sizes.groupBy("canopy").agg(
        F.max(F.struct("count", "label"))["label"].alias("main")
    )

    n_unique = F.zeroifnull("count")
    diff_budget = F.col("n_shingles") * (100 - scheme.percent)
    kind_prefix = F.when(
        n_unique * (100 + scheme.percent) > diff_budget, "far_"
    ).otherwise("near_")
    kind = F.concat(kind_prefix, F.expr("if(label = main, 'main', 'stray')"))
    with_counts = join_lookup(large_canopies, main_labels, ["canopy"]).join(
        unique_shingles.groupBy("doc_id").count(), "doc_id", "left"
    )
    return with_counts.where(n_unique * 100 <= diff_budget).select(
        "canopy", "doc_id", "places", kind.alias("kind")
    )


def _remaining_tiles(candidates: DataFrame, block_size: int) -> DataFrame:
    """Return `(tile, doc_id)`, with one tile for each pair of a canopy's blocks whose kinds must be compared."""

    def list_block_ids(kind: str) -> Column:
        return F.expr(
            f"transform(array_repeat('{kind}', int({kind})), (name, number) -> concat(name, number))"
        )

    def select_by_kind(values: Mapping[str, Column]) -> Column:
        return F.coalesce(
            *[F.when(F.col("kind") == kind, value) for kind, value in values.items()]
        )

    block_counts = {
        kind: _count_blocks(F.col("kind") == kind, block_size)
        for kind in _KINDS_TO_COMPARE
    }
    block_id = F.concat(
        "kind",
        F.pmod(
            F.xxhash64("doc_id"),
            select_by_kind({kind: F.col(kind) for kind in _KINDS_TO_COMPARE}),
        ),
    )
    other_block_ids = select_by_kind(
        {
            kind: F.concat(*map(list_block_ids, other_kinds))
            for kind, other_kinds in _KINDS_TO_COMPARE.items()
        }
    )
    with_counts = with_group_aggregates(
        candidates, ["canopy"], ["doc_id"], **block_counts
    )
    block_pairs = with_counts.select(
        "canopy",
        "doc_id",
        block_id.alias("own"),
        F.explode(other_block_ids).alias("other"),
    )
    return block_pairs.selectExpr(
        "xxhash64(canopy, least(own, other), greatest(own, other)) AS tile", "doc_id"
    )


def _link_within_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return `(node, root)` edges from each non-root set to the smallest id in its component within a tile."""

    def generate_edges(groups: Iterable[list[tuple]]) -> Iterator[dict[str, int]]:
        for rows in groups:
            _, ids, encoded_sets = zip(*sorted(rows))
            roots = scheme.roots(
                [np.frombuffer(encoded, np.uint64) for encoded in encoded_sets]
            )
            yield from (
                {"node": node, "root": ids[root]}
                for node, root in zip(ids, roots)
                if node != ids[root]
            )

    def generate_edge_batches(groups: Iterable[list[tuple]]) -> Batches:
        edges = generate_edges(groups)
        while batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch)

    return map_groups(
        tiles.join(shingle_sets, "doc_id").select("tile", "doc_id", "shingles"),
        generate_edge_batches,
        "node long, root long",
    )


def _apply_labels(
    df: DataFrame, id_col: str, labels: DataFrame, output_col: str
) -> DataFrame:
    """Set `output_col` to the label of the id in `id_col`, falling back to the id itself."""
    joined = join_lookup(df, labels.toDF(id_col, "found"), [id_col], "left")
    return joined.withColumn(output_col, F.coalesce("found", id_col)).drop("found")
