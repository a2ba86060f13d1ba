"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
This removes a constant fraction of the nodes for any graph topology, so the iteration count is
logarithmic even for long chains. Fully contracted components drop out of the graph immediately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize, create_scratch_folder

# Once the contracted graph has at most this many edges, running union-find in a single task is
# faster than scheduling more iterations.
MAX_UNION_FIND_EDGES = 100_000


def build_star_edges(
    members: DataFrame, group_col: str, node_col: str, max_size: int | None = None
) -> DataFrame:
    """Build edges ``(a, b)`` from each member to its group's lowest node, rather than all pairs.

    Groups with more than ``max_size`` rows produce no edges.
    """
    hubs = members.groupBy(group_col).agg(
        F.min(node_col).alias("b"), F.count("*").alias("size")
    )
    hubs = hubs.filter("size > 1")
    if max_size is not None:
        hubs = hubs.filter(F.col("size") <= max_size)
    edges = lookup(members, hubs.drop("size"), group_col, spread_by=node_col)
    return edges.select(F.col(node_col).alias("a"), "b").filter("a != b")


def connected_components(
    edges: DataFrame, max_union_find_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Label each ``node`` in edges ``(a, b)`` with its ``component`` (lowest node) and ``size``."""
    with create_scratch_folder(edges.sparkSession, "components") as folder:
        edges = materialize(edges.select("a", "b"), folder / "edges")
        root_mappings = []
        while not root_mappings or edges.count() > max_union_find_edges:
            step = len(root_mappings)
            root_mappings.append(
                materialize(_choose_random_roots(edges, step), folder / f"roots-{step}")
            )
            edges = materialize(
                _contract_edges(edges, root_mappings[-1]), folder / f"edges-{step}"
            )

        roots = _run_union_find(edges)
        for step, mapping in reversed(list(enumerate(root_mappings))):
            roots = materialize(
                _propagate_roots(mapping, roots), folder / f"followed-{step}"
            )

        summary = roots.groupBy("root").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        return materialize(
            lookup(roots, summary, "root", spread_by="node").drop("root")
        )


def _choose_random_roots(edges: DataFrame, step: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    priority = F.struct(F.xxhash64("neighbour", F.lit(step)), "neighbour")
    return neighbours.groupBy("node").agg(F.min(priority)["neighbour"].alias("root"))


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each endpoint with its root, dropping self-loops and duplicate edges."""
    joined = lookup(edges, roots.toDF("a", "root_a"), "a", spread_by="b")
    joined = lookup(
        joined, roots.toDF("b", "root_b"), "b", spread_by="a", sample_from=edges
    )
    min_root = F.least("root_a", "root_b")
    max_root = F.greatest("root_a", "root_b")
    return (
        joined.filter("root_a != root_b")
        .select(min_root.alias("a"), max_root.alias("b"))
        .distinct()
    )


def _propagate_roots(earlier_roots: DataFrame, final_roots: DataFrame) -> DataFrame:
    """Map the nodes of an earlier iteration to their final roots."""
    joined = lookup(
        earlier_roots,
        final_roots.toDF("root", "last_root"),
        "root",
        "left",
        spread_by="node",
    )
    return joined.select("node", F.coalesce("last_root", "root").alias("root"))


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Run union-find on a graph known to be small. The UDF is nested so it is pickled by value."""

    def union_find(batches):
        import pyarrow

        parent, node_type = {}, None

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            node_type = batch.schema.field("a").type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(a)] = find_root(b)
        if parent:
            columns = {
                "node": list(parent),
                "root": [find_root(node) for node in parent],
            }
            yield pyarrow.record_batch(
                {k: pyarrow.array(v, node_type) for k, v in columns.items()}
            )

    return edges.coalesce(1).mapInArrow(union_find, edges.toDF("node", "root").schema)
