"""Group near-duplicate documents using locality-sensitive hashing (LSH) on SetSketch registers.

Documents with identical shingle sets collapse into one node. Nodes that match on a band share a
bucket. Two nodes in a bucket get an edge if their estimated Jaccard similarity is high enough and
an exact comparison of their shingle sets verifies it.

Candidate pairs are never materialized. Each node is first compared with the hub (most central
node) of each of its buckets, which connects a text and any number of its variants in linear time.
Buckets that still span many components are pruned of nodes with too many exclusive shingles to
match, such as pages that only share a footer. The remaining nodes outside a bucket's largest
component are compared with the whole bucket, tile by tile. The resulting connected components are
the same as for an all-pairs comparison within every bucket.
"""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from routebook.functions.expressions import aliased_columns
from routebook.llm import set_sketch
from routebook.llm.frames import add_columns, map_groups, pack_rows, unpack_rows
from routebook.llm.shingles import SetTable, count_exclusive_shingles, shingle_sets
from routebook.llm.sieve import bloom_might_contain
from routebook.llm.tiles import TILE_KEY, attach_component_ids, assign_tiles
from routebook.operators.graphs import attach_components
from routebook.operators.skew import lookup, top_n_per_group
from routebook.workspace import ScratchFolder, materialize, scratch

TILE_SHINGLES = 500_000

_ROW_KEY = ["doc_id", "digest"]
_ANY_BAND = -1
_MIN_NODE_WEIGHT = 500
_FEW_GROUPS_THRESHOLD = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents with a Jaccard similarity of at least ``percent``.

    A shingle set holds the distinct sequences of ``shingle_words`` words, with ASCII letters
    lowercased. A shorter text is a single shingle. The number of bands of ``band_size`` registers
    and the margin on the similarity estimate are each chosen to keep the false-negative
    probability below ``miss`` for a pair at the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    band_size: int = 5
    miss: float = 1e-7

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and self.shingle_words > 0 and 0 < self.miss < 1
        ):
            raise ValueError(
                "need 0 < percent <= 100, shingle_words > 0 and 0 < miss < 1"
            )

    @property
    def registers(self) -> int:
        """The number of registers per sketch."""
        band_mismatch_prob = max(1 - (self.percent / 100) ** self.band_size, self.miss)
        return self.band_size * math.ceil(math.log(self.miss, band_mismatch_prob))

    @property
    def lowest_estimate(self) -> float:
        """The minimum Jaccard estimate for a pair to be verified, from Hoeffding's bound."""
        return self.percent / 100 - math.sqrt(
            -math.log(self.miss) / (2 * self.registers)
        )


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the group's ``component_id`` and ``kept`` for each row.

    The component id is the smallest id in the connected component, and that document is kept.
    A row whose text is null or has no words has an empty shingle set; it matches nothing and is
    kept, as is a row with a null id. Duplicate rows produce duplicate results. Texts may be of any
    length, other columns are ignored, and empty input produces empty output. ``tile_shingles``
    limits the size of each side of a tile and does not affect the result.
    """
    return _assign_duplicate_groups(docs, config, tile_shingles).drop("digest")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all columns unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_counts = (
        _assign_duplicate_groups(docs, config, tile_shingles)
        .groupBy(*_ROW_KEY, "kept")
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT kept OR count > 1"))
    packed_df = _pack_with_row_key(docs)
    maybe_duplicate = bloom_might_contain(duplicate_keys, "doc_id")
    deduplicated_df = top_n_per_group(
        packed_df.filter(maybe_duplicate), _ROW_KEY, [xxhash64(to_json("row"))], 1
    )
    retained_df = deduplicated_df.join(
        duplicate_keys.filter("NOT kept"), _ROW_KEY, "left_anti"
    )
    return unpack_rows(packed_df.filter(~maybe_duplicate)).union(
        unpack_rows(retained_df)
    )


def _pack_with_row_key(docs: DataFrame) -> DataFrame:
    return pack_rows(docs, doc_id=col("doc_id").cast("long"), digest=xxhash64("text"))


def _assign_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    texts = _pack_with_row_key(docs).select(*_ROW_KEY, "row.text")
    with scratch(docs.sparkSession) as folder:
        sketches = folder.save(_sketch_texts(texts, config))
        nodes = folder.settle(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("content")
            .agg(F.min(struct(*_ROW_KEY, "buckets")).alias("first"))
            .select("content", "first.*", monotonically_increasing_id().alias("node"))
        )
        edges = _find_edges(texts, nodes, config, tile_shingles, folder)
        components = attach_component_ids(
            nodes.selectExpr("content", "node", "doc_id first_id"), edges
        )
        component_expr = "if(doc_id IS NOT NULL, coalesce(component_id, doc_id), NULL)"
        return materialize(
            lookup(sketches, components, ["content"], "left").select(
                *_ROW_KEY,
                "n_shingles",
                *aliased_columns(
                    component_id=component_expr, kept=f"doc_id <=> {component_expr}"
                ),
            )
        )


def _sketch_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(text_batch: pa.Array) -> tuple[list, list, list]:
        sets = shingle_sets(text_batch, config.shingle_words)
        registers = set_sketch.sketch_sets(sets, config.registers)
        buckets = list(set_sketch.band_keys(registers, config.band_size))
        return (
            list(map(len, sets)),
            [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            buckets,
        )

    schema = "n_shingles long, content binary, buckets array<long>"
    return add_columns(texts, ["text"], sketch_batch, schema).drop("text")


def _find_edges(
    texts: DataFrame,
    nodes: DataFrame,
    config: SimilarityConfig,
    tile_shingles: int,
    folder: ScratchFolder,
) -> DataFrame:
    """Return enough verified edges (``a``, ``b``) between nodes to connect every component."""
    members = _find_shared_buckets(nodes, folder)
    candidates = folder.settle(
        nodes.select("node", *_ROW_KEY).join(members, "node", "left_semi")
    )
    candidate_texts = lookup(
        texts.filter(bloom_might_contain(candidates, "doc_id")), candidates, _ROW_KEY
    )
    shingles_df = folder.settle(_add_shingle_sets(candidate_texts, config))

    def verify_candidates(cells: DataFrame) -> DataFrame:
        weights = shingles_df.selectExpr("node", "weight", "node AS salt")
        tile_assignments = assign_tiles(
            folder.save(lookup(cells, weights, ["node"])), tile_shingles
        )
        tiles = lookup(tile_assignments, shingles_df, ["node"]).groupBy(*TILE_KEY)
        return folder.settle(
            map_groups(
                tiles, lambda tile: _find_tile_edges(tile, config), "a long, b long"
            )
        )

    hub_edges = verify_candidates(_build_hub_cells(members))
    non_hub_members = folder.save(
        attach_components(members.filter("node != hub"), "node", hub_edges, scope=[])
    )
    non_hub_members = _prune_unmatchable_nodes(
        non_hub_members, shingles_df, config.percent, folder
    )
    return hub_edges.union(verify_candidates(_build_unresolved_cells(non_hub_members)))


def _find_shared_buckets(nodes: DataFrame, folder: ScratchFolder) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's ``hub``.

    The hub is the member with the most collisions across all of its buckets.
    """
    node_buckets = nodes.select("node", posexplode("buckets").alias("band", "bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").count().filter("count > 1")
    members = folder.settle(lookup(node_buckets, bucket_sizes, ["bucket"]))
    collision_counts = members.groupBy("node").agg(*aliased_columns(mates="sum(count)"))
    hubs = (
        members.join(
            collision_counts.join(nodes.select("node", "doc_id"), "node"), "node"
        )
        .groupBy("bucket")
        .agg(*aliased_columns(hub="min(struct(-mates, doc_id, node)).node"))
    )
    return folder.save(lookup(members.drop("count"), hubs, ["bucket"]))


def _add_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batch(text_batch: pa.Array) -> tuple[list, list, list]:
        sets = shingle_sets(text_batch, config.shingle_words)
        registers = set_sketch.sketch_sets(sets, config.registers)
        weights = [max(len(shingles), _MIN_NODE_WEIGHT) for shingles in sets]
        return (
            [shingles.view(np.int64) for shingles in sets],
            [sketch.tobytes() for sketch in registers],
            weights,
        )

    texts = texts.select("node", "text").dropDuplicates(["node"])
    schema = "shingles array<long>, registers binary, weight long"
    return add_columns(texts, ["text"], shingle_batch, schema).drop("text")


def _build_hub_cells(members: DataFrame) -> DataFrame:
    """Build one cell per hub, comparing it with the other members of every bucket it is the hub of."""
    return (
        members.select("hub", "node")
        .distinct()
        .select(
            "node",
            *aliased_columns(cell="hub", band=str(_ANY_BAND), component="node"),
            *aliased_columns(
                left="node = hub", right="node != hub", outside="node = hub"
            ),
        )
    )


def _prune_unmatchable_nodes(
    members: DataFrame, shingles_df: DataFrame, percent: int, folder: ScratchFolder
) -> DataFrame:
    """Remove nodes that cannot match another component from buckets with many components.

    Uses an upper bound on Jaccard similarity: at best, the intersection contains all of the node's
    shingles that occur in any other component, and the other node is as small as the bucket allows.
    """
    component_counts = members.groupBy("bucket").agg(
        *aliased_columns(groups="count(DISTINCT component)")
    )
    large_buckets = folder.save(
        component_counts.filter(f"groups > {_FEW_GROUPS_THRESHOLD}")
    )
    if large_buckets.isEmpty():
        return members
    large_bucket_members = folder.save(
        lookup(members, large_buckets, ["bucket"], "left_semi")
    )
    node_components = large_bucket_members.select("node", "component").distinct()
    node_shingles = folder.settle(
        shingles_df.select("node", "shingles").join(node_components, "node")
    )
    overlap_bounds = (
        node_shingles.selectExpr("node", "bigint(size(shingles)) AS size")
        .join(count_exclusive_shingles(node_shingles), "node", "left")
        .selectExpr("node", "size", "size - coalesce(own, 0) AS shared")
        .filter(f"100 * shared >= {percent} * size")
    )
    candidates = folder.settle(lookup(large_bucket_members, overlap_bounds, ["node"]))
    min_sizes = candidates.groupBy("bucket").agg(*aliased_columns(smallest="min(size)"))
    can_match = f"100 * shared >= {percent} * (size + greatest(smallest - shared, 0))"
    retained_members = (
        lookup(candidates, min_sizes, ["bucket"])
        .filter(can_match)
        .select(*members.columns)
    )
    return folder.save(
        lookup(members, large_buckets, ["bucket"], "left_anti").union(retained_members)
    )


def _build_unresolved_cells(members: DataFrame) -> DataFrame:
    """Build one cell per bucket that still spans multiple components.

    Each cell compares the nodes outside the largest component with all members. Buckets with
    identical members are deduplicated, keeping the one with the lowest band.
    """
    largest_component = "max(struct(nodes, component)).component"
    unresolved_buckets = (
        members.groupBy("bucket", "band", "component")
        .agg(*aliased_columns(nodes="count(*)", roster="bit_xor(xxhash64(node))"))
        .groupBy("bucket", "band")
        .agg(
            *aliased_columns(
                main=largest_component, groups="count(*)", roster="bit_xor(roster)"
            )
        )
        .filter("groups > 1")
    )
    distinct_buckets = top_n_per_group(
        unresolved_buckets, ["roster"], ["band"], 1
    ).select("bucket", "main")
    return lookup(members, distinct_buckets, ["bucket"]).select(
        "node",
        "band",
        "component",
        *aliased_columns(
            cell="bucket",
            left="component != main",
            right="true",
            outside="component != main",
        ),
    )


def _find_tile_edges(tile: pa.Table, config: SimilarityConfig) -> np.ndarray:
    """Find edges that merge the tile's components. A pair is compared only in its first matching band."""
    node_ids = np.array(tile["node"])
    is_outside = np.array(tile["outside"])
    left, right = (np.flatnonzero(np.array(tile[side])) for side in ("left", "right"))
    components = tile["component"].to_numpy().copy()
    band = tile["band"][0].as_py()
    registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), np.uint16)
    registers = registers.reshape(len(node_ids), -1)
    pair_mask = ~is_outside[right] | (node_ids[right] > node_ids[left, None])
    for earlier_keys in set_sketch.band_keys(registers, config.band_size).T[
        : max(band, 0)
    ]:
        pair_mask &= earlier_keys[right] != earlier_keys[left, None]

    sets = SetTable(tile["shingles"].combine_chunks())
    edges = []
    for left_idx, right_mask in zip(left, pair_mask):
        candidates = right[right_mask & (components[right] != components[left_idx])]
        if not len(candidates):
            continue
        estimates = set_sketch.estimate_jaccard(
            registers[left_idx],
            registers[candidates],
            sets.sizes[left_idx],
            sets.sizes[candidates],
        )
        matches = sets.alike(
            left_idx, candidates[estimates >= config.lowest_estimate], config.percent
        )
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            edges += [
                (node_ids[left_idx], neighbor)
                for neighbor in node_ids[matches[first_indices]]
            ]
            components[np.isin(components, matched_components)] = components[left_idx]
    return np.array(edges, np.int64).reshape(-1, 2).T
