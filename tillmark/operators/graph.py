"""Tree roots, connected components and shortest distances, computed with iterative joins.

Each iteration is checkpointed to shared storage, which truncates lineage and limits the cost of a lost
executor to one iteration. Only the final result is retained. Every loop runs to convergence, with no
depth limit.

Joins on high-degree nodes are salted. Adaptive query execution (AQE) is not enough here: it splits a skewed
partition by map task, and after one iteration a single task has written all the rows of such a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.frames import union_all
from tillmark.operators.joins import join_lookup, join_lookup_salted
from tillmark.storage.workspace import ScratchSpace


def find_roots(links: DataFrame) -> DataFrame:
    """Resolve `(node, parent)` links, one per node, to `(node, root, depth)`.

    A root is a parent with no link of its own. Nodes in or leading into a cycle get a null root
    and depth. Uses pointer jumping, so a chain of n nodes takes about log2(n) iterations.
    """
    with ScratchSpace() as scratch:
        return scratch.keep(_find_roots(links, scratch))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for a two-column DataFrame of undirected edges.

    Each component is identified by its smallest node, which has no row of its own. Each iteration links
    every node to its smallest neighbour and contracts the resulting trees into their roots. Later
    iterations see only the edges between components, so the iteration count is logarithmic.
    """
    edges = edges.toDF("node", "parent")
    labels = edges.selectExpr("node", "parent AS component").limit(0)
    with ScratchSpace() as scratch:
        edges = scratch.store(_deduplicate_edges(edges))
        while not edges.isEmpty():
            min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("parent"))
            roots = _find_roots(min_neighbours, scratch).select("node", "root")
            relabelled = _replace_with_root(labels, "component", roots).union(roots)
            # Contracting a large component creates duplicate edges, which must be dropped before the second join.
            contracted = _replace_with_root(
                _replace_with_root(edges, "node", roots).distinct(), "parent", roots
            )
            previous = labels, edges
            labels, edges = scratch.store(relabelled), scratch.store(
                _deduplicate_edges(contracted)
            )
            scratch.release(*previous)
        return scratch.keep(labels)


def find_nearest_origins(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search over shared groups and return `(member, hops, origin)`.

    `memberships` holds `(member, group)` and `origins` holds the starting members. `origin` is the nearest
    origin, with ties going to the smallest; unreachable members are omitted. The search traverses the
    bipartite member-group graph, so a group of n members costs n rows rather than n^2 pairs.
    """
    memberships = memberships.toDF("member", "group").distinct()
    shared_groups = (
        memberships.groupBy("group").count().where("count > 1").select("group")
    )
    with ScratchSpace() as scratch:
        unexplored = checkpoint = scratch.store(
            join_lookup(memberships, shared_groups, ["group"], "left_semi")
        )
        frontier = scratch.store(
            origins.toDF("member").distinct().withColumn("origin", F.col("member"))
        )
        levels = [frontier]
        while True:
            frontier_groups = (
                unexplored.join(frontier, "member")
                .groupBy("group")
                .agg(F.min("origin").alias("origin"))
            )
            # Prune visited members and groups so that each iteration scans less data.
            unvisited = unexplored.join(frontier, "member", "left_anti")
            expanded = join_lookup_salted(
                unvisited,
                frontier_groups,
                ["group"],
                ["member"],
                "left",
                among=unexplored,
            )
            previous, checkpoint = checkpoint, scratch.store(expanded)
            scratch.release(previous)
            reached = checkpoint.where("origin IS NOT NULL")
            frontier = scratch.store(
                reached.groupBy("member").agg(F.min("origin").alias("origin"))
            )
            if frontier.isEmpty():
                break
            levels.append(frontier)
            unexplored = checkpoint.where("origin IS NULL").drop("origin")
        return scratch.keep(
            union_all(
                level.selectExpr("member", f"{hops}L AS hops", "origin")
                for hops, level in enumerate(levels)
            )
        )


def _find_roots(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    pending = scratch.store(
        links.selectExpr("node", "parent AS ancestor", "1L AS depth", "false AS rooted")
    )
    resolved: list[DataFrame] = []
    while True:
        ancestor_lookup = union_all([pending, *resolved]).toDF(
            "ancestor", "next", "further", "next_rooted"
        )
        advanced = scratch.store(
            join_lookup_salted(
                pending, ancestor_lookup, ["ancestor"], ["node"], "left"
            ).selectExpr(
                "node",
                "coalesce(next, ancestor) AS ancestor",
                "depth + coalesce(further, 0) AS depth",
                "coalesce(next_rooted, true) AS rooted",
            )
        )
        resolved.append(advanced.where("rooted"))
        pending = advanced.where("NOT rooted")
        # Depths are contiguous, so if an iteration resolves no nodes, the rest are in or lead into a cycle.
        resolved_count, pending_count = advanced.selectExpr(
            "count_if(rooted)", "count_if(NOT rooted)"
        ).first()
        if resolved_count == 0 or pending_count == 0:
            break
    return union_all(
        [
            union_all(resolved).selectExpr("node", "ancestor AS root", "depth"),
            pending.select("node"),
        ]
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_exprs = [
        "greatest(node, parent) AS node",
        "least(node, parent) AS parent",
    ]
    return edges.where("node <> parent").selectExpr(*canonical_exprs).distinct()


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = join_lookup_salted(
        df, roots.toDF(column, "root"), [column], df.drop(column).columns, "left"
    )
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")
