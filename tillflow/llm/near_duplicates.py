"""Near-duplicate clustering using LSH over DartMinHash signatures, with exact verification.

1. Texts with identical shingles collapse into one *node*, so exact duplicates cost a single
   signature row.
2. Each LSH bucket is identified by its minimum node, the *pivot*. The union of a pivot's buckets is
   its *neighbourhood*, so any two nodes that share a bucket share a neighbourhood.
3. A task computes exact similarities in a neighbourhood, and emits one edge per node, not per pair.
4. A neighbourhood too large for one task is hash-partitioned into blocks twice, with different
   seeds. That connects a large cluster in linear time, but can miss individual edges, so a second
   pass follows. It prunes nodes that overlap too little with other clusters to match them, and
   compares the rest against all other clusters in their neighbourhood, block by block.

No match is lost within a bucket, however large. LSH banding is the only source of false negatives.
"""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.llm import arrays, darts
from tillflow.llm.batches import Batches, map_batches
from tillflow.llm.tables import materialize_lookup, unique_column_name, anti_join
from tillflow.operators.components import connected_components, build_edges
from tillflow.operators.skew import lookup_join, semi_join

# Prevents floating-point error from pruning a node that lies exactly on a bound.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NearDuplicateSearch:
    """Similarity and block size settings for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingle counts is at least
    `threshold`. With the default bands, the false negative rate is 1 in 20,000 at similarity 0.8 and
    1 in five billion at 0.9. A block holds about `block_bytes` of text, or `block_docs` short texts.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows_per_band: int = 5
    block_bytes: int = 4 * 2**20
    block_docs: int = 1024

    def sketch(self, texts: DataFrame) -> DataFrame:
        """Map `node, text` rows to `node`, a `digest` of the shingle counts, and LSH `bands`."""

        def sketch_batches(batches: Batches) -> Batches:
            for batch in batches:
                sets = darts.build_shingle_sets(batch["text"], self.shingle_words)
                band_keys = darts.lsh_band_keys(sets, self.bands, self.rows_per_band)
                bands = pa.FixedSizeListArray.from_arrays(band_keys.ravel(), self.bands)
                columns = [
                    batch["node"],
                    _compute_digests(sets),
                    bands.cast(pa.list_(pa.int64())),
                ]
                yield pa.record_batch(columns, ["node", "digest", "bands"])

        return map_batches(
            texts, sketch_batches, "node bigint, digest binary, bands array<bigint>"
        )

    def _cost(self) -> Column:
        """Return the fraction of a block's capacity that a text uses."""
        return F.greatest(
            F.octet_length("text") / self.block_bytes, F.lit(1 / self.block_docs)
        )

    def _links_within(self, tiles: DataFrame) -> DataFrame:
        """Compare texts per `pivot, tile`, and link each node to its component's minimum node."""

        def find_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            sets = darts.build_shingle_sets(
                tile["text"].combine_chunks(), self.shingle_words
            )
            nodes = tile["node"].to_numpy()
            roots = nodes[
                _label_components(
                    darts.pairwise_weighted_jaccard(sets) >= self.threshold
                )
            ]
            return pa.table(
                {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
            )

        grouped = tiles.select("pivot", "tile", "node", "text").groupBy("pivot", "tile")
        return grouped.applyInArrow(find_edges, "high bigint, low bigint")

    def _first_links(
        self, members: DataFrame, texts: DataFrame, oversized: DataFrame
    ) -> DataFrame:
        tile_keys = (
            F.array(F.lit(seed), _hash_block_id(F.col("blocks"), seed))
            for seed in (0, 1)
        )
        tiles = F.when(F.col("blocks").isNotNull(), F.array(*tile_keys))
        joined = lookup_join(members, oversized, ["pivot"], "left").join(texts, "node")
        return self._links_within(joined.withColumn("tile", F.explode_outer(tiles)))

    def _linkable(self, candidates: DataFrame) -> DataFrame:
        """Return the nodes that could match another cluster, with their `size` and `reach`.

        The total weight a node shares with all other clusters is an upper bound on its overlap with
        any one of them. That gives `reach`, an upper bound on the size of a matching node.
        """

        def explode_shingles(batches: Batches) -> Batches:
            for batch in batches:
                sets = darts.build_shingle_sets(batch["text"], self.shingle_words)
                row_indices = arrays.lengths_to_row_indices(sets.sizes)
                columns = {
                    name: batch[name].take(row_indices)
                    for name in ("node", "component")
                }
                columns.update(
                    shingle=sets.elements.view(np.int64), weight=sets.weights
                )
                yield pa.record_batch({**columns, "size": sets.totals()[row_indices]})

        schema = (
            "node bigint, component bigint, shingle bigint, weight bigint, size bigint"
        )
        shingles = storage.materialize(
            map_batches(candidates, explode_shingles, schema), "shingles"
        )
        shared = lookup_join(
            shingles, _find_multi_cluster_keys(shingles, "shingle"), ["shingle"]
        )
        size = F.min("size")
        max_match_size = F.sum("weight") * (1 + 1 / self.threshold) - size + _TOLERANCE
        nodes = shared.groupBy("node").agg(
            size.alias("size"), max_match_size.alias("reach")
        )
        return nodes.filter(F.col("reach") >= self.threshold * F.col("size"))

    def _missed_links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Find edges the first pass missed between the components of `pivot, node, component`."""
        multi_cluster = lookup_join(
            members, _find_multi_cluster_keys(members, "pivot"), ["pivot"]
        )
        candidates = (
            multi_cluster.select("node", "component").distinct().join(texts, "node")
        )
        costs = texts.select("node", self._cost().alias("cost"))
        linkable = members.join(self._linkable(candidates), "node").join(costs, "node")
        linkable = storage.materialize(linkable, "linkable")

        min_sizes = linkable.groupBy("pivot").agg(F.min("size").alias("smallest"))
        eligible = lookup_join(linkable, min_sizes, ["pivot"]).filter(
            F.col("reach") >= F.col("smallest")
        )
        clusters = eligible.groupBy("pivot", "component").agg(
            F.sum("cost").alias("cost")
        )
        layouts = clusters.groupBy("pivot").agg(
            F.max(F.struct("cost", "component"))["component"].alias("major"),
            F.ceil(F.max("cost")).alias("major_blocks"),
            F.ceil(F.sum("cost") - F.max("cost")).alias("minor_blocks"),
        )
        layouts = materialize_lookup(
            layouts.filter(F.col("minor_blocks") > 0), "layouts"
        )

        # Blocks of the largest cluster don't need to be compared with each other.
        n_minor = F.col("minor_blocks")
        n_major = F.col("major_blocks")
        is_major = F.col("component") == F.col("major")
        block_id = F.when(is_major, n_minor + _hash_block_id(n_major, 2)).otherwise(
            _hash_block_id(n_minor, 2)
        )
        other_ids = F.sequence(
            F.lit(0), F.when(is_major, n_minor).otherwise(n_minor + n_major) - 1
        )
        tiles = F.transform(
            other_ids, lambda other_id: F.sort_array(F.array(block_id, other_id))
        )
        joined = eligible.join(layouts, "pivot").join(texts, "node")
        joined = joined.withColumn("tile", F.explode(tiles))
        return self._links_within(joined.withColumn("node", F.col("component")))

    def components(self, all_texts: DataFrame) -> DataFrame:
        """Return `node, component` for the `node, text` rows that have a near duplicate."""
        sketches = storage.materialize(self.sketch(all_texts), "sketches")
        members = storage.materialize(_build_neighbourhoods(sketches), "neighbourhoods")
        texts = semi_join(all_texts, members.select("node")).distinct()
        texts = storage.materialize(texts, "candidates")

        costs = members.join(texts.select("node", self._cost().alias("cost")), "node")
        oversized = costs.groupBy("pivot").agg(F.ceil(F.sum("cost")).alias("blocks"))
        oversized = storage.materialize(oversized.filter(F.col("blocks") > 1), "crowds")
        exact_edges = build_edges(sketches, "node", ["digest"])
        clusters = connected_components(
            exact_edges.union(self._first_links(members, texts, oversized))
        )
        if oversized.isEmpty():
            return clusters

        component = F.coalesce("component", "node").alias("component")
        oversized_members = members.join(oversized, "pivot", "left_semi").join(
            clusters, "node", "left"
        )
        oversized_members = storage.materialize(
            oversized_members.select("pivot", "node", component), "crowded"
        )
        return _merged(
            clusters,
            storage.materialize(self._missed_links(oversized_members, texts), "links"),
        )


def _compute_digests(sets: darts.WeightedSets) -> pa.Array:
    weighted = sets.elements + sets.weights.view(np.uint64)
    segments = np.split(weighted, arrays.lengths_to_offsets(sets.sizes)[1:-1])
    return pa.array([blake2b(segment, digest_size=16).digest() for segment in segments])


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with its connected component's lowest index."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _hash_block_id(n_blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "pivot", "node"), n_blocks)


def _find_multi_cluster_keys(df: DataFrame, key: str) -> DataFrame:
    spans_clusters = (F.min("component") < F.max("component")).alias("differ")
    return df.groupBy(key).agg(spans_clusters).filter("differ").select(key)


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    deduped = (
        sketches.groupBy("digest")
        .agg(F.min("node"), F.any_value("bands"))
        .drop("digest")
    )
    deduped = storage.materialize(deduped.toDF("node", "bands"), "originals")
    buckets = deduped.select("node", F.explode("bands").alias("bucket"))
    edges = build_edges(buckets, "node", ["bucket"])
    endpoints = F.explode(F.array("low", "high")).alias("node")
    return edges.select(F.col("low").alias("pivot"), endpoints).distinct()


def _merged(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge clusters joined by new edges, running connected components on only those clusters."""
    if edges.isEmpty():
        return clusters
    merged = connected_components(edges)
    relabelled = lookup_join(
        clusters, merged.toDF("component", "united"), ["component"], "left"
    )
    relabelled = relabelled.select(
        "node", F.coalesce("united", "component").alias("component")
    )
    return relabelled.union(merged).distinct()


def _find_duplicate_ids(
    docs: DataFrame, search: NearDuplicateSearch, id_column: str, text_column: str
) -> DataFrame:
    """Return `node, component` for every id except the minimum id of each cluster."""
    texts = docs.select(F.col(id_column).cast("bigint"), text_column).toDF(
        "node", "text"
    )
    clusters = search.components(texts.filter(F.col("node").isNotNull()))
    return clusters.filter(F.col("node") != F.col("component"))


def find_near_duplicates(
    docs: DataFrame,
    search: NearDuplicateSearch = NearDuplicateSearch(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace `class_id`, the cluster's minimum id, and `kept`, true for that document.

    Ids must be integers. Matching ignores case and whitespace differences. A text shorter than a
    shingle matches only exact duplicates, and null, empty and blank texts all match each other.
    Rows that share an id count as one document, with the matches of all its texts. A row with a
    null id has no cluster and is kept. Empty input produces empty output.
    """
    node_col = unique_column_name(docs, "node")
    component_col = unique_column_name(docs, "component")
    duplicates = _find_duplicate_ids(docs, search, id_column, text_column).toDF(
        node_col, component_col
    )
    joined = docs.join(
        materialize_lookup(duplicates, "classes"),
        F.col(id_column) == F.col(node_col),
        "left",
    )
    results = {
        "class_id": F.coalesce(component_col, id_column),
        "kept": F.col(node_col).isNull(),
    }
    return joined.withColumns(results).drop(node_col, component_col)


def drop_near_duplicates(
    docs: DataFrame,
    search: NearDuplicateSearch = NearDuplicateSearch(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unchanged row per cluster, choosing the minimum id and then the minimum text.

    All rows with a null id are kept. Texts are not shuffled as long as there are few duplicates.
    """
    duplicates = _find_duplicate_ids(docs, search, id_column, text_column).select(
        "node"
    )
    counts = docs.groupBy(F.col(id_column).alias("node")).count()
    repeated_ids = storage.materialize(
        counts.filter(F.col("count") > 1).select("node"), "repeated"
    )
    unique_docs = anti_join(docs, F.col(id_column), duplicates.union(repeated_ids))
    if repeated_ids.isEmpty():
        return unique_docs
    rows = docs.select(id_column, text_column, F.struct("*")).toDF(
        "node", "text", "row"
    )
    tied_rows = semi_join(rows, repeated_ids.join(duplicates, "node", "left_anti"))
    deduped = tied_rows.groupBy("node").agg(
        F.min_by("row", F.struct("text")).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))
