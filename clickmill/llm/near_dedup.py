"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles and exact verification.

Texts whose signatures match in an LSH band share a *bucket* and form candidate pairs. Clusters are the connected
components of the verified pairs. They are found without enumerating every pair in a bucket:

1. Compare each member with the bucket's most representative member, its *pivot*. This resolves most buckets.
2. Compare members still outside the pivot's cluster with the rest of their bucket, in tiles of bounded size.
   Only pairs already in the same cluster are skipped, so no edge between clusters is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm import corpus
from clickmill.llm.arrays import (
    to_column_batches,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    rows_of,
)
from clickmill.llm.runtime import Scratch, map_batches, store
from clickmill.llm.shingle_vectors import SimilarityConfig, node, build_shingle_vectors
from clickmill.llm.weighted_minhash import intersection_weight
from clickmill.operators.graphs import connected_components
from clickmill.operators.joins import first_per_key, salted_lookup_join

_VECTOR_COLUMNS = ["total", "shingles", "weights"]
_EDGE_SCHEMA = "node binary, neighbour binary"

# Approximate limits on shingles and texts per side of a tile. Whichever is reached first applies.
TILE_SHINGLES = 2**19
TILE_TEXTS = 256


def _find_pivot_edges(
    members: DataFrame,
    vectors: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    def is_near_duplicate(
        total_weight: float, pivot_total_weight: float, *buffers: bytes
    ) -> bool:
        intersection = intersection_weight(
            *map(np.frombuffer, buffers, [np.uint64, np.float32] * 2)
        )
        return similarity.is_reached(
            intersection, total_weight + pivot_total_weight - intersection
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return to_column_batches(
            row[:2] for row in rows_of(batches) if is_near_duplicate(*row[2:])
        )

    pairs = scratch.store(
        members.filter("node != pivot").select("node", "pivot").distinct()
    )
    pivots = vectors.select(
        F.col("node").alias("pivot"),
        *(F.col(name).alias(f"pivot_{name}") for name in _VECTOR_COLUMNS),
    )
    pair_vectors = salted_lookup_join(pairs, pivots, "pivot").join(vectors, "node")
    columns = [
        "node",
        "pivot",
        "total",
        "pivot_total",
        "shingles",
        "weights",
        "pivot_shingles",
        "pivot_weights",
    ]
    return scratch.store(
        map_batches(pair_vectors.select(columns), verify_pairs, _EDGE_SCHEMA)
    )


def _find_tile_edges(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[bytes, bytes]]:
    """Yield the edges of a spanning forest over the tile's components that are linked by near-duplicate pairs."""
    (shingles, offsets), (weights, _) = (
        flatten_bytes(tile[name].combine_chunks()) for name in ("shingles", "weights")
    )
    unique_shingles, shingle_indices = np.unique(
        shingles.view(np.uint64), return_inverse=True
    )
    weights = weights.view(np.float32)
    offsets = offsets // 8
    totals = tile["total"].to_numpy()
    sizes = np.diff(offsets)
    component_ids = tile["component"].to_pylist()
    is_probe = tile["probes"].to_numpy()
    cluster_labels = (
        tile["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    dense_weights = np.zeros(len(unique_shingles))
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(
            ~is_probe & (cluster_labels != cluster_labels[probe])
        )
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        candidate_entries = concat_ranges(offsets[candidates], sizes[candidates])
        dense_weights[shingle_indices[probe_slice]] = weights[probe_slice]
        intersection = np.add.reduceat(
            np.minimum(
                dense_weights[shingle_indices[candidate_entries]],
                weights[candidate_entries],
            ),
            lengths_to_offsets(sizes[candidates])[:-1],
        )
        dense_weights[shingle_indices[probe_slice]] = 0
        for neighbour in candidates[
            similarity.is_reached(
                intersection, totals[probe] + totals[candidates] - intersection
            )
        ]:
            if cluster_labels[neighbour] != cluster_labels[probe]:
                cluster_labels[cluster_labels == cluster_labels[neighbour]] = (
                    cluster_labels[probe]
                )
                yield component_ids[probe], component_ids[neighbour]


def _find_cross_component_edges(
    members: DataFrame,
    components: DataFrame,
    vectors: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Find edges between existing ``components`` by verifying the pairs in each bucket that are not yet connected."""
    labelled_members = scratch.store(
        members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )

    def count_tiles(condition: str) -> Column:
        text_count_sql, shingle_count_sql = (
            f"sum({column}) FILTER (WHERE {condition})" for column in ("texts", "size")
        )
        return F.expr(
            f"CAST(ceil(greatest({text_count_sql} / {TILE_TEXTS}, {shingle_count_sql} / {TILE_SHINGLES})) AS int)"
        )

    component_stats = labelled_members.groupBy("bucket", "component").agg(
        F.expr("count_if(node != pivot) AS texts"),
        F.sum("size").alias("size"),
        F.expr("any(node = pivot) AS leads"),
    )
    unresolved_buckets = (
        component_stats.groupBy("bucket")
        .agg(
            F.expr("count_if(texts > 0) AS classes"),
            F.expr("max(component) FILTER (WHERE leads) AS main"),
            count_tiles("true").alias("width"),
            count_tiles("NOT leads").alias("height"),
        )
        .filter("classes > 1")
    )
    # Replicate each member across one column of its bucket's tile grid. Members outside the pivot's component
    # are also replicated across one row as probes.
    tile_assignments_sql = """inline(concat(
        transform(sequence(0, height - 1), y -> struct(pmod(hash(node), width) AS x, y AS y, false AS probes)),
        IF(component = main, array(),
            transform(sequence(0, width - 1), x -> struct(x AS x, pmod(hash(node), height) AS y, true AS probes)))))"""
    members_with_grid = salted_lookup_join(
        labelled_members.filter("node != pivot"), unresolved_buckets, "bucket"
    ).select("node", "component", "bucket", "main", "width", "height")

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = list(_find_tile_edges(tile, similarity))
        return pa.table(
            [
                pa.array([edge[endpoint] for edge in edges], pa.binary())
                for endpoint in (0, 1)
            ],
            ["node", "neighbour"],
        )

    tile_rows = members_with_grid.join(
        vectors.select("node", *_VECTOR_COLUMNS), "node"
    ).selectExpr("bucket", "component", *_VECTOR_COLUMNS, tile_assignments_sql)
    return scratch.store(
        tile_rows.groupBy("bucket", "x", "y").applyInArrow(verify_tile, _EDGE_SCHEMA)
    )


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return ``(node, component)`` for each distinct text, excluding the smallest node of each cluster."""
    vectors = build_shingle_vectors(docs, similarity, scratch)
    bucketed = vectors.select(
        "node", "rarity", "size", F.explode("bands").alias("bucket")
    )
    pivot = F.expr("min(struct(rarity, node)).node AS pivot")
    pivots = (
        bucketed.groupBy("bucket")
        .agg(pivot, F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    members = scratch.store(
        salted_lookup_join(bucketed, pivots, "bucket").select(
            "bucket", "node", "size", "pivot"
        )
    )
    components = connected_components(
        _find_pivot_edges(members, vectors, similarity, scratch)
    )
    cross_edges = _find_cross_component_edges(
        members, components, vectors, similarity, scratch
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(
            components.toDF("node", "neighbour").union(cross_edges)
        )
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key and ``doc_id`` with its cluster's canonical row (``first``) and size."""
    with Scratch() as scratch:
        clusters = _cluster_texts(docs, similarity, scratch)
        doc_nodes = scratch.store(docs.select(*corpus.key(), corpus.doc_id(), node()))
        labelled = salted_lookup_join(doc_nodes, clusters, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        labelled = scratch.store(labelled.drop("node"))
        canonical_rows = labelled.groupBy("component").agg(
            F.min(F.struct(*corpus.KEY_COLUMNS, "doc_id")).alias("first"),
            F.count("*").alias("class_size"),
        )
        return store(
            salted_lookup_join(labelled, canonical_rows, "component").drop("component")
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, is_duplicate)`` per row; ``class_id`` is the cluster's smallest id.

    A cluster contains documents that are transitively connected by near-duplicate pairs. Identical texts always
    share a cluster, and a text with no words is clustered only with identical texts. Every document except the
    first in its cluster is a duplicate. Repeated rows count towards the size and get the same result.
    """
    return _assign_clusters(docs, similarity).selectExpr(
        "doc_id",
        "first.doc_id AS class_id",
        "class_size",
        "doc != first.doc OR tag != first.tag AS is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_near_duplicates` cluster, with all its columns."""
    multi_row_clusters = _assign_clusters(docs, similarity).filter("class_size > 1")
    duplicate_keys = (
        multi_row_clusters.filter("doc != first.doc OR tag != first.tag")
        .select(corpus.KEY_COLUMNS)
        .distinct()
    )
    candidates, non_candidates = corpus.split_by_candidate_keys(
        corpus.to_keyed_rows(docs), multi_row_clusters
    )
    unique_candidates = first_per_key(
        candidates, corpus.KEY_COLUMNS, [F.xxhash64(F.col("row").cast("string"))]
    )
    return non_candidates.union(
        unique_candidates.join(duplicate_keys, corpus.KEY_COLUMNS, "left_anti")
    ).select("row.*")


def drop_near_duplicates_by_original_text(
    docs: DataFrame,
    original_docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Cluster documents by their unedited text in ``original_docs`` and keep the rows with each cluster's smallest id.

    Rows are matched by id. A row is also kept if its id is missing from ``original_docs`` or maps to several clusters.
    """
    canonical_key = F.struct("first.doc", "first.tag")
    original_clusters = (
        _assign_clusters(original_docs, similarity)
        .groupBy("doc")
        .agg(
            F.min(canonical_key).alias("origin"),
            F.max(canonical_key).alias("last_origin"),
        )
        .filter("origin = last_origin")
        .drop("last_origin")
    )
    with Scratch() as scratch:
        members = scratch.store(
            salted_lookup_join(docs.select(*corpus.key()), original_clusters, "doc")
        )
        canonical_ids = members.groupBy("origin").agg(F.min("doc").alias("first_doc"))
        duplicate_keys = store(
            salted_lookup_join(members, canonical_ids, "origin")
            .filter("doc != first_doc")
            .select(corpus.KEY_COLUMNS)
            .distinct()
        )
    candidates, non_candidates = corpus.split_by_candidate_keys(
        corpus.to_keyed_rows(docs), duplicate_keys
    )
    return non_candidates.union(
        candidates.join(duplicate_keys, corpus.KEY_COLUMNS, "left_anti")
    ).select("row.*")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster."""
    return cluster_near_duplicates(corpus.read_table(spark, data_dir, "documents"))
