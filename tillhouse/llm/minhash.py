"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Link documents with identical shingle sets and pick one representative per set.
2. Bucket the sets by LSH band and compare full signatures within each bucket.
3. Group the matches into candidate clusters, fetch their texts once and verify exact similarity.
4. Compute connected components over the verified edges.

Candidate pairs are never materialized: each bucket or cell emits one edge per member, to its local component root.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import flatten_bytes, map_groups, slices, make_text_udf
from tillhouse.llm.components import connected_components
from tillhouse.llm.runtime import steps, store, utf8
from tillhouse.llm.shingles import SimilarityConfig
from tillhouse.operators.history import top_n_per_key
from tillhouse.operators.joins import join_null_safe, lookup_join, union_all
from tillhouse.session import broadcast_if_small

BUCKET_ROWS = 2048
BLOCK_ROWS = 2048
BLOCK_BYTES = 4 * 2**20
_MINHASH_BYTES = 4


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    bucket_rows: int = BUCKET_ROWS,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``.

    Each task compares at most ``bucket_rows`` signatures or roughly twice ``block_bytes`` of text at a time. Larger
    groups are split without losing matches, so both settings affect only performance.

    Texts that are null or contain no words have no shingles and match nothing. Long texts are not truncated. The
    similarity threshold is inclusive. Rows with the same id belong to one component, which includes the matches of
    all their texts. Rows with a null id skip comparison and are kept with a null component. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), utf8(text_column).alias("text")
    )
    texts = texts.withColumn("version", F.xxhash64("text"))
    with steps() as store_result:
        sketches = store(_compute_sketches(texts, config))
        valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
        unique_sets = store(
            valid_sketches.groupBy("set_key")
            .agg(
                F.min(F.struct("id", "version", "n_bytes", "signature")).alias("first")
            )
            .select(F.monotonically_increasing_id().alias("node"), "set_key", "first.*")
        )
        exact_matches = valid_sketches.select("set_key", "id").join(
            unique_sets.selectExpr("set_key", "id AS root"), "set_key"
        )

        buckets = store(
            _drop_singleton_buckets(
                _assign_lsh_buckets(unique_sets, config.hashes, config.band_rows)
            )
        )
        clusters = connected_components(
            _find_candidate_edges(buckets, unique_sets, config, bucket_rows)
        )
        members = store(
            _build_cluster_members(clusters, buckets, unique_sets, texts, block_bytes)
        )
        edges = union_all(
            [
                exact_matches.select("id", "root"),
                _verify_exact_similarity(members, config, block_bytes),
            ]
        )

        components = connected_components(edges).withColumnRenamed("node", "id")
        return store_result(
            lookup_join(sketches.select("id", "n_shingles"), components, ["id"]).select(
                F.col("id").alias(id_column),
                "n_shingles",
                F.coalesce("component", "id").alias("component_id"),
                F.isnull("component").alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, with all columns, deduplicated by id and text."""
    dedup_results = find_near_duplicates(
        documents, config, id_column=id_column, text_column=text_column
    )
    id_counts = dedup_results.groupBy(F.col(id_column).alias("id"), "kept").count()
    duplicate_ids = broadcast_if_small(id_counts.where("NOT kept OR count > 1"))
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("version"),
        F.struct("*").alias("row"),
    )
    deduplicated = join_null_safe(rows, duplicate_ids, ["id"], "left_anti")
    if duplicate_ids.where("kept").count():
        duplicate_rows = join_null_safe(
            rows, duplicate_ids.where("kept"), ["id"], "left_semi"
        )
        first_per_key = top_n_per_key(
            duplicate_rows, ["id", "version"], [F.xxhash64(F.col("row").cast("string"))]
        )
        deduplicated = deduplicated.union(first_per_key.select(rows.columns))
    return deduplicated.select("row.*")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = config.shingle_sets(batch)
        fields = {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "set_key": [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            "signature": [
                config.signature(shingles).tobytes() for shingles in shingle_sets
            ],
        }
        return pa.record_batch(fields).to_struct_array()

    sketch_udf = make_text_udf(
        texts.sparkSession,
        sketch_batch,
        "struct<n_shingles: long, set_key: binary, signature: binary>",
    )
    sketches = texts.select(
        "id",
        "version",
        F.length("text").alias("n_bytes"),
        sketch_udf("text").alias("sketch"),
    )
    return sketches.select("id", "version", "n_bytes", "sketch.*")


def _assign_lsh_buckets(
    unique_sets: DataFrame, n_hashes: int, band_rows: int
) -> DataFrame:
    """Assign each ``node`` to one ``bucket`` per band of ``band_rows`` MinHash values."""
    band_bytes = band_rows * _MINHASH_BYTES

    def hash_band(band: Column) -> Column:
        return F.xxhash64(
            band, F.substring("signature", band * band_bytes + 1, band_bytes)
        )

    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(n_hashes // band_rows - 1)), hash_band
    )
    return unique_sets.select("node", F.explode(buckets).alias("bucket"))


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop buckets with a single entry and add the bucket ``size`` to the remaining entries."""
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    return lookup_join(entries, bucket_sizes, ["bucket"], "inner")


def _find_candidate_edges(
    buckets: DataFrame,
    unique_sets: DataFrame,
    config: SimilarityConfig,
    bucket_rows: int,
) -> DataFrame:
    """Return edges connecting all nodes that share a bucket and pass the signature comparison.

    Shared boilerplate skews buckets by filling them with otherwise dissimilar documents, so members of oversized
    buckets are rebucketed by their rarest MinHash values. If a bucket is still oversized, its members are mostly
    boilerplate. They all become candidates for exact verification.
    """
    is_oversized = F.col("size") > bucket_rows
    skewed_nodes = buckets.where(is_oversized).select("node")
    if not skewed_nodes.count():
        return _compare_signatures(buckets, unique_sets, config)

    rebucketed = store(
        _drop_singleton_buckets(
            store(
                _select_rarest_minhashes(
                    unique_sets.join(skewed_nodes, "node", "left_semi"), config
                )
            )
        )
    )
    signature_edges = _compare_signatures(
        buckets.unionByName(rebucketed).where(~is_oversized), unique_sets, config
    )
    still_oversized = rebucketed.where(is_oversized)
    bucket_roots = still_oversized.groupBy("bucket").agg(F.min("node").alias("root"))
    return signature_edges.unionByName(
        lookup_join(still_oversized, bucket_roots, ["bucket"], "inner").select(
            "node", "root"
        )
    )


def _select_rarest_minhashes(
    unique_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Apply prefix filtering: signatures that differ in at most d values share one of their d + 1 rarest values."""
    minhashes = _assign_lsh_buckets(unique_sets, config.hashes, 1)
    with_counts = lookup_join(
        minhashes, minhashes.groupBy("bucket").count(), ["bucket"]
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("node").orderBy("count", "bucket")
    )
    prefix_length = config.hashes - config.least_agreement + 1
    return (
        with_counts.withColumn("rarity", rarity_rank)
        .where(F.col("rarity") <= prefix_length)
        .select("node", "bucket")
    )


def _compare_signatures(
    buckets: DataFrame, unique_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare signatures within size-limited buckets. Buckets with identical members are deduplicated first."""

    def compare_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        signatures = (
            flatten_bytes(batch["signature"])[0].view("<u4").reshape(len(batch), -1)
        )
        roots = [
            start + config.roots_by_signature(signatures[start:end])
            for start, end in pairwise(bounds)
        ]
        nodes = batch["node"].to_numpy()
        return pa.record_batch(
            {"node": nodes, "root": _min_id_by_root(nodes, np.concatenate(roots))}
        )

    members = (
        buckets.groupBy("bucket")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .select(F.xxhash64("nodes").alias("team"), "nodes")
        .distinct()
        .select("team", F.explode("nodes").alias("node"))
    )
    return map_groups(
        members.join(unique_sets.select("node", "signature"), "node"),
        "team",
        compare_batch,
        "node long, root long",
    )


def _min_id_by_root(ids: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Label each local component with its minimum id to reduce work in the distributed connected components step."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]


def _build_cluster_members(
    clusters: DataFrame,
    buckets: DataFrame,
    unique_sets: DataFrame,
    texts: DataFrame,
    block_bytes: int,
) -> DataFrame:
    """Return each candidate's text, its ``cluster`` and the number of ``blocks`` in that cluster.

    A cluster's hub is its most representative member: the one with the most bucket collisions. Ties are broken by
    node id, because a nondeterministic choice could give a cluster two hubs after a task retry.
    """
    cluster_roots = clusters.selectExpr("component AS node", "component").distinct()
    members = store(
        clusters.unionByName(cluster_roots)
        .join(buckets.groupBy("node").agg(F.sum("size").alias("company")), "node")
        .join(unique_sets, "node")
        .selectExpr(
            "node", "component AS cluster", "company", "id", "version", "n_bytes"
        )
    )
    cluster_stats = members.groupBy("cluster").agg(
        _block_count(block_bytes).alias("blocks"),
        F.max_by("node", F.struct("company", "node")).alias("hub"),
    )
    candidates = broadcast_if_small(
        lookup_join(members, cluster_stats, ["cluster"], "inner")
    )
    return (
        texts.join(candidates, ["id", "version"])
        .dropDuplicates(["node"])
        .selectExpr(
            "node", "cluster", "blocks", "node = hub AS is_hub", "id", "n_bytes", "text"
        )
    )


def _block_count(block_bytes: int) -> Column:
    effective_bytes = F.greatest("n_bytes", F.lit(block_bytes / BLOCK_ROWS))
    return F.least(F.ceil(F.sum(effective_bytes) / block_bytes), F.count("*"))


def _verify_exact_similarity(
    members: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return id edges with the same connectivity as an all-pairs comparison of each cluster's full shingle sets.

    Large clusters are hash-partitioned into blocks, with the hub replicated to each. Members connected to the hub
    are transitively connected to each other, so only the unmatched members need comparing against other blocks.
    """

    def assign_block(count_column: str) -> Column:
        return F.pmod(F.xxhash64("node"), count_column)

    def list_blocks(count_column: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_column) - 1)

    block_ids = F.when(F.col("is_hub"), list_blocks("blocks")).otherwise(
        F.array(assign_block("blocks"))
    )
    block_members = members.withColumn("block", F.explode(block_ids))
    block_results = store(
        _find_cell_components(block_members, F.xxhash64("cluster", "block"), config)
    )
    unmatched = block_results.where("is_stray").select("node")
    if not unmatched.count():
        return block_results.select("id", "root")

    unmatched = store(members.join(unmatched, "node", "left_semi"))
    block_counts = broadcast_if_small(
        unmatched.groupBy("cluster").agg(
            _block_count(block_bytes).alias("stray_blocks")
        )
    )
    replicated_members = members.join(block_counts, "cluster").select(
        "*",
        assign_block("blocks").alias("block"),
        F.explode(list_blocks("stray_blocks")).alias("stray_block"),
    )
    replicated_unmatched = unmatched.join(block_counts, "cluster").select(
        "*",
        F.explode(list_blocks("blocks")).alias("block"),
        assign_block("stray_blocks").alias("stray_block"),
    )
    cross_block_results = _find_cell_components(
        replicated_members.unionByName(replicated_unmatched),
        F.xxhash64("cluster", "block", "stray_block"),
        config,
    )
    return block_results.unionByName(cross_block_results).select("id", "root")


def _find_cell_components(
    members: DataFrame, cell_key: Column, config: SimilarityConfig
) -> DataFrame:
    """Return each member's component ``root`` id within its cell.

    ``is_stray`` flags members of multi-block clusters that are not connected to the hub.
    """

    def find_components(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        shingle_sets = [
            shingles
            for texts in slices(batch["text"])
            for shingles in config.shingle_sets(texts)
        ]
        cell_roots = [
            start + config.roots_by_shingles(shingle_sets[start:end])
            for start, end in pairwise(bounds)
        ]
        roots = np.concatenate(cell_roots)
        ids = batch["id"].to_numpy()
        reaches_hub = np.isin(
            roots, roots[batch["is_hub"].to_numpy(zero_copy_only=False)]
        )
        is_unmatched = ~reaches_hub & (batch["blocks"].to_numpy() > 1)
        return pa.record_batch(
            [batch["node"], ids, _min_id_by_root(ids, roots), is_unmatched],
            names=columns,
        )

    columns = ["node", "id", "root", "is_stray"]
    cells = members.select(
        cell_key.alias("cell"), "node", "id", "blocks", "is_hub", "text"
    )
    return map_groups(
        cells,
        "cell",
        find_components,
        "node long, id long, root long, is_stray boolean",
    )
