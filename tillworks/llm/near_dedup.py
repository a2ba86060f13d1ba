"""Near-duplicate clustering with MinHash LSH, Bayesian pruning and exact Jaccard verification.

1. Documents with identical shingle sets are collapsed into one node.
2. LSH banding assigns nodes to buckets. Text is shuffled only for nodes that share a bucket.
3. Buckets with the same minimum node form a neighbourhood, which is split into bounded-size tiles.
   A task prunes the candidate pairs of one tile and verifies the rest. It emits a spanning forest
   rather than all matching pairs. Nearly every neighbourhood fits in a single tile.
4. Each member of an oversized neighbourhood is assigned to two random tiles, which connects a large
   duplicate cluster in linear time.
5. If a bucket still spans several components, the shingles exclusive to each text are counted. This
   rules out texts that only share a template, again in linear time. All remaining pairs that could
   change a cluster are verified tile by tile, so no candidate is missed.

Words are compared after ASCII lowercasing. Rows with a null id or a null, empty or blank text match
nothing. Duplicate rows get the same result, and different texts with the same minimum id fall into
one cluster. Empty input produces an empty result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import sum_where
from tillworks.llm.corpus import select_id_and_text, filter_by_ids
from tillworks.llm.minhash import SIGNATURE_VALUE, MinHashConfig, find_spanning_edges
from tillworks.llm.tasks import map_batches, map_groups, to_utf8_bytes
from tillworks.operators.components import connected_components
from tillworks.operators.joins import lookup
from tillworks.sources.files import Folder
from tillworks.sources.scratch import materialize, create_scratch_folder

# Approximate number of documents per block. A long document counts as several.
DOCUMENTS_PER_BLOCK = 256
SHINGLES_PER_DOCUMENT = 1024

# An exhaustive tile holds two blocks, because smaller tiles would replicate each text more often.
# A random tile holds half a block, which generates fewer pairs without extra replication.
RANDOM_TILES_PER_BLOCK = 4

_SKETCH_SCHEMA = (
    "doc_id long, text string, n_shingles long, digest binary, signature binary"
)
_SHINGLES_SCHEMA = "node long, set long, shingle long"


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the minimum id in the connected component. That document is the one kept.
    """
    texts = select_id_and_text(docs)
    with create_scratch_folder(docs.sparkSession, "near-copies") as folder:
        sketches = materialize(
            _compute_sketches(texts, similarity).drop("text"), folder / "sketches"
        )
        nodes = materialize(
            _deduplicate_shingle_sets(sketches, block_documents), folder / "nodes"
        )
        components = _find_components(nodes, texts, similarity, folder)

        digest_components = nodes.join(components, "node", "left").select(
            "digest", F.coalesce("component", "node").alias("component")
        )
        joined = lookup(
            sketches.drop("signature"),
            digest_components,
            "digest",
            "left",
            spread_by="doc_id",
        )
        component = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")
        )
        is_kept = F.col("doc_id").eqNullSafe(component)
        return materialize(
            joined.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one full row per cluster. Among rows sharing an id, keep the text that sorts first."""
    clusters = find_near_duplicates(docs, similarity).filter(
        F.col("doc_id").isNotNull()
    )
    id_stats = clusters.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_ids = materialize(id_stats.filter("NOT kept OR n > 1"))

    duplicate_id_rows = filter_by_ids(
        docs, affected_ids.filter("kept").select("doc_id"), "left_semi"
    )
    deduplicated = (
        duplicate_id_rows.select(F.struct("*").alias("row"))
        .groupBy("row.doc_id")
        .agg(F.min_by("row", F.struct("row.text")).alias("row"))
    )
    return filter_by_ids(docs, affected_ids.select("doc_id"), "left_anti").union(
        deduplicated.select("row.*")
    )


def _compute_sketches(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        return [
            *batch.columns,
            *zip(*map(similarity.sketch, to_utf8_bytes(batch["text"]))),
        ]

    return map_batches(texts, sketch_batch, _SKETCH_SCHEMA)


def _deduplicate_shingle_sets(sketches: DataFrame, block_documents: int) -> DataFrame:
    """Return one ``node`` (the minimum id) per shingle set, with its ``weight`` in blocks."""
    doc_equivalents = F.greatest(
        F.max("n_shingles") / SHINGLES_PER_DOCUMENT, F.lit(1.0)
    )
    return (
        sketches.dropna(subset=["doc_id", "digest"])
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            F.least(doc_equivalents / block_documents, F.lit(1.0)).alias("weight"),
            F.any_value("signature").alias("signature"),
        )
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: MinHashConfig, folder: Folder
) -> DataFrame:
    members = materialize(_find_shared_buckets(nodes, similarity), folder / "members")
    candidate_ids = materialize(members.select("node").distinct(), folder / "wanted")
    sketches = _compute_sketches(
        filter_by_ids(texts, candidate_ids, "left_semi").distinct(), similarity
    )
    sketches = materialize(
        sketches.withColumnRenamed("doc_id", "node"), folder / "suspects"
    )

    def find_edges(assignments: DataFrame, name: str) -> DataFrame:
        tiles = assignments.join(sketches.select("node", "signature", "text"), "node")
        edges = map_groups(
            tiles, "tile", partial(_find_tile_edges, similarity), "a long, b long"
        )
        return materialize(edges, folder / name)

    neighbours = members.select("hub", "node", "weight").distinct()
    num_tiles = F.ceil(RANDOM_TILES_PER_BLOCK * F.sum("weight")).alias("tiles")
    tile_counts = neighbours.groupBy("hub").agg(num_tiles)
    oversized_hubs = materialize(tile_counts.filter("tiles > 2"), folder / "crowded")
    edges = find_edges(
        _assign_random_tiles(neighbours, oversized_hubs, members), "links"
    )
    components = connected_components(edges)
    if oversized_hubs.isEmpty():
        return components

    oversized_members = lookup(
        members, oversized_hubs, "hub", "left_semi", spread_by="node"
    )
    labelled = materialize(
        oversized_members.join(components, "node", "left"), folder / "labelled"
    )
    unresolved = materialize(_find_unresolved_members(labelled), folder / "unsettled")
    if unresolved.isEmpty():
        return components

    candidates = materialize(
        _filter_candidates(unresolved, sketches, similarity), folder / "contenders"
    )
    extra_edges = find_edges(_assign_exhaustive_tiles(candidates, folder), "late-links")
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )


def _find_shared_buckets(nodes: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return the members of each multi-node LSH ``bucket``, with its minimum node as ``hub``."""
    band_bytes = similarity.band_rows * SIGNATURE_VALUE.itemsize
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    ]
    members = nodes.select(
        "node", "weight", F.explode(F.array(buckets)).alias("bucket")
    )
    hubs = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    return lookup(
        members, hubs.filter("size > 1").drop("size"), "bucket", spread_by="node"
    )


def _assign_random_tiles(
    neighbours: DataFrame, oversized_hubs: DataFrame, members: DataFrame
) -> DataFrame:
    with_counts = lookup(
        neighbours, oversized_hubs, "hub", "left", spread_by="node", sample_from=members
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    tile_indices = (
        F.pmod(F.xxhash64("node", "hub", F.lit(seed)), num_tiles) for seed in range(2)
    )
    tiles = F.array_distinct(
        F.array(*(F.array("hub", index) for index in tile_indices))
    )
    return with_counts.select(
        "node", F.col("node").alias("component"), F.explode(tiles).alias("tile")
    )


def _find_unresolved_members(labelled: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, with the largest as ``main``."""
    members = labelled.withColumn("component", F.coalesce("component", "node"))
    buckets = members.groupBy("bucket").agg(
        F.max(F.struct("size", "component"))["component"].alias("main"),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    unresolved = lookup(members, buckets.filter("mixed"), "bucket", spread_by="node")
    return unresolved.select("main", "node", "component", "weight").distinct()


def _filter_candidates(
    unresolved: DataFrame, sketches: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Keep members whose shingle overlap with all other members combined could allow a match.

    At threshold t, the overlap must cover a fraction t of the larger set and 2t / (1 + t) of the
    smaller. ``leads`` flags members that could be the smaller set of a matching pair.
    """
    node_groups = unresolved.groupBy("node").agg(F.min("main").alias("crowd"))
    shingle_sets = sketches.join(node_groups, "node").withColumn(
        "set", F.xxhash64("digest")
    )
    size = F.col("n_shingles")
    t = similarity.exact_threshold
    # Allow one extra shingle so that rounding cannot exclude a true match.
    max_overlap = size - F.zeroifnull("own") + 1
    eligible = (
        shingle_sets.join(
            _count_exclusive_shingles(shingle_sets, similarity), ["node", "set"], "left"
        )
        .filter(max_overlap > size * float(t))
        .groupBy("node")
        .agg(F.bool_or(max_overlap > size * float(2 * t / (1 + t))).alias("leads"))
    )
    return unresolved.join(eligible, "node")


def _count_exclusive_shingles(
    shingle_sets: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Count the shingles exclusive to each ``set``. Hash collisions can only lower the count.

    Sorting by ``crowd`` co-locates related texts, so a shared shingle is emitted once per batch,
    with a null owner, instead of once per text.
    """

    def deduplicate_shingles(batch: pa.RecordBatch) -> tuple:
        hashes = list(map(similarity.shingle_hashes, to_utf8_bytes(batch["text"])))
        row_indices = np.repeat(np.arange(len(batch)), list(map(len, hashes)))
        unique = np.unique_all(np.concatenate(hashes))
        owners = pa.array(row_indices[unique.indices], mask=unique.counts > 1)
        return (
            batch["node"].take(owners),
            batch["set"].take(owners),
            unique.values.view("<i8"),
        )

    texts = shingle_sets.orderBy("crowd", "node").select("node", "set", "text")
    shingles = map_batches(texts, deduplicate_shingles, _SHINGLES_SCHEMA)
    owners = shingles.groupBy("shingle").agg(
        F.count("*").alias("batches"),
        F.min("node").alias("node"),
        F.min("set").alias("set"),
    )
    exclusive = owners.filter("batches = 1 AND node IS NOT NULL")
    return exclusive.groupBy("node", "set").agg(F.count("*").alias("own"))


def _assign_exhaustive_tiles(candidates: DataFrame, folder: Folder) -> DataFrame:
    """Assign tiles that pair each outer block with every block, skipping inner-inner pairs.

    Inner blocks hold either the main component or the members with ``leads`` false, whichever gives
    fewer outer blocks. Outer blocks are numbered first. Block counts are materialized because
    floating-point sums of the weights could differ when a lost task is recomputed.
    """

    def is_outer(by_lead: Column) -> Column:
        return F.when(by_lead, F.col("leads")).otherwise(
            F.col("component") != F.col("main")
        )

    def count_blocks(by_lead: Column) -> Column:
        return F.struct(
            F.ceil(sum_where(is_outer(by_lead), "weight")).alias("outer"),
            F.ceil(sum_where(~is_outer(by_lead), "weight")).alias("inner"),
            by_lead.alias("by_lead"),
        )

    best_split = F.least(count_blocks(F.lit(False)), count_blocks(F.lit(True))).alias(
        "cheaper"
    )
    block_counts = (
        candidates.groupBy("main").agg(best_split).select("main", "cheaper.*")
    )
    block_counts = materialize(
        block_counts.filter(F.col("outer") > 0), folder / "blocks"
    )
    with_counts = lookup(candidates, block_counts, "main", spread_by="node")
    in_outer = is_outer(F.col("by_lead"))
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    node_hash = F.xxhash64("node")
    block = F.when(in_outer, F.pmod(node_hash, num_outer)).otherwise(
        num_outer + F.pmod(node_hash, num_inner)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(in_outer, num_outer + num_inner).otherwise(num_outer) - 1
    )

    def tile_key(other_block: Column) -> Column:
        return F.array(
            "main", F.least(block, other_block), F.greatest(block, other_block)
        )

    return with_counts.select(
        "node",
        "component",
        F.explode(F.transform(other_blocks, tile_key)).alias("tile"),
    )


def _find_tile_edges(similarity: MinHashConfig, tile: pa.Table) -> np.ndarray:
    edges = find_spanning_edges(
        similarity,
        to_utf8_bytes(tile["text"]),
        tile["signature"].to_pylist(),
        tile["component"].to_numpy(),
    )
    return tile["node"].to_numpy()[np.array(list(edges), int).reshape(-1, 2).T]
