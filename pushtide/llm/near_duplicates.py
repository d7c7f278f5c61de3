"""Near-duplicate detection using MinHash LSH, with a star graph of candidate edges per bucket.

Two documents share an edge if their word shingle sets meet the Jaccard similarity threshold. Each
connected component is a duplicate group.

1. Documents with identical shingle sets are collapsed into a single node.
2. Nodes whose signatures match in a band share a bucket. Each node's full set is compared only with
   the bucket's centre, its minimum node id, so a bucket of n nodes costs n - 1 comparisons.
3. A star misses edges between nodes that are not similar to its centre. Nodes in buckets that still
   span several components are therefore rebucketed by their rarest shingles. This prefix filter
   (Xiao et al., 2008) covers every edge between two components, without pairing nodes that merely
   share a long passage or a source text. More centres are tried until every bucket is resolved.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    max_by,
    row_number,
    struct,
)

from pushtide.llm.corpus import (
    Stage,
    deduplicate_by_id,
    staging,
    materialize_to_storage,
    add_struct_fields,
)
from pushtide.llm.minhash import (
    compute_band_keys,
    compute_set_digests,
    build_shingle_sets,
    compute_signatures,
)
from pushtide.llm.tasks import map_blocks, encode_utf8
from pushtide.operators.components import find_component_roots
from pushtide.operators.joins import broadcast_if_small

# Initial and maximum number of extra star centres per bucket in each iteration. Spark applies a
# window group limit of up to 1,000 rows per bucket before the shuffle.
_FIRST_STARS, _MOST_STARS = 32, 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity s shares no bucket with probability (1 - s^rows)^bands. With the
    defaults, this false negative rate is 5 in a million at 0.8 and 6 in a billion at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes sharing `overlap` shingles meet the threshold."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            size + other_size
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (min id in group) and `kept`.

    Text that is null or has no words has no shingles and matches nothing. Rows are deduplicated by
    `doc_id`, rows with a null id are dropped, and other columns are ignored.
    """
    return _build_duplicate_groups(
        deduplicate_by_id(docs.select("doc_id", "text")), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the lowest id in each group from `find_near_duplicate_groups`."""
    docs = deduplicate_by_id(docs)
    duplicates = _build_duplicate_groups(
        docs.select("doc_id", "text"), similarity
    ).filter("not kept")
    return docs.join(broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti")


def _build_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    # Every join here is between staged tables, so both sides are plain shuffles. This lets Spark
    # split partitions that are skewed by a hot bucket, centre or digest.
    with staging() as stage:
        sketches = stage(_compute_sketches(docs, similarity))
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
        first_values = (first(name).alias(name) for name in ("n_shingles", "keys"))
        nodes = stage(by_digest.agg(F.min("doc_id").alias("node"), *first_values))
        members = _get_bucket_members(nodes, stage)
        shingle_sets = stage(
            _get_node_shingle_sets(docs, members.select("node").distinct(), similarity)
        )

        candidates = members.filter("node != centre")
        roots = find_component_roots(
            stage(_verify_candidate_pairs(candidates, shingle_sets, similarity)),
            "node",
            "centre",
        )
        unresolved = stage(
            _find_unresolved_nodes(candidates, roots, stage).join(shingle_sets, "node")
        )
        roots = _merge_remaining_components(unresolved, roots, similarity, stage)

        groups = _add_component(nodes.select("digest", "node"), roots)
        component = coalesce("component", "doc_id")
        return materialize_to_storage(
            sketches.join(groups, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                (component == col("doc_id")).alias("kept"),
            )
        )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_size = similarity.shingle_words
    num_bands = similarity.bands
    rows_per_band = similarity.rows

    def sketch_block(texts: pa.Array) -> dict:
        shingles, offsets = build_shingle_sets(texts, shingle_size)
        keys = compute_band_keys(
            compute_signatures(shingles, offsets, num_bands * rows_per_band), num_bands
        )
        return {
            "n_shingles": np.diff(offsets),
            "digest": compute_set_digests(shingles, offsets),
            "keys": pa.ListArray.from_arrays(
                num_bands * np.arange(len(texts) + 1), keys.ravel()
            ),
        }

    schema = "n_shingles bigint, digest binary, keys array<bigint>"
    return add_struct_fields(
        docs, map_blocks(sketch_block, schema, encode_utf8())
    ).drop("text")


def _get_bucket_members(nodes: DataFrame, stage: Stage) -> DataFrame:
    """Return each `node` of every multi-node `bucket`, with its `centre` and `smallest` set size."""
    entries = nodes.select("node", "n_shingles", explode("keys").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("centre"),
        F.min("n_shingles").alias("smallest"),
        count("*").alias("n"),
    )
    shared_buckets = stage(buckets.filter("n > 1").drop("n"))
    return stage(entries.drop("n_shingles").join(shared_buckets, "bucket"))


def _get_node_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the full set of `shingles` and its `size` for each given node."""
    shingle_size = similarity.shingle_words

    def shingle_block(texts: pa.Array) -> dict:
        shingles, offsets = build_shingle_sets(texts, shingle_size)
        shingle_sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
        return {"shingles": shingle_sets, "size": np.diff(offsets)}

    texts = docs.withColumnRenamed("doc_id", "node").join(
        broadcast_if_small(nodes), "node", "semi"
    )
    shingle_struct = map_blocks(
        shingle_block, "shingles array<bigint>, size bigint", encode_utf8(), bulky=True
    )
    return add_struct_fields(texts, shingle_struct).drop("text")


def _verify_candidate_pairs(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `centre`) pairs whose full shingle sets meet the similarity threshold."""
    shingle_sets = shingle_sets.select("node", "shingles", "size")
    centres = shingle_sets.toDF("centre", "centre_shingles", "centre_size")
    pairs = candidates.select("node", "centre").distinct().join(shingle_sets, "node")
    overlap = F.size(array_intersect("shingles", "centre_shingles"))
    is_match = similarity.reached(overlap, col("size"), col("centre_size"))
    return pairs.join(centres, "centre").filter(is_match).select("node", "centre")


def _add_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "node", "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")


def _has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("spans")


def _find_unresolved_nodes(
    candidates: DataFrame, roots: DataFrame, stage: Stage
) -> DataFrame:
    """Return nodes in multi-component buckets, with the `smallest` set size in those buckets."""
    members = stage(_add_component(candidates, roots))
    unresolved_buckets = stage(
        members.groupBy("bucket").agg(_has_multiple_components()).filter("spans")
    )
    by_node = members.join(unresolved_buckets, "bucket", "semi").groupBy(
        "node", "component"
    )
    return by_node.agg(F.min("smallest").alias("smallest"))


def _build_prefix_filter_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Bucket each node by every shingle that could be the rarest one it shares with a match.

    Only shingles found in multiple components are considered. `rest` counts a node's shingles from
    the current one to the most frequent. This upper bound on the overlap must meet the threshold.
    """
    postings = nodes.select("*", explode("shingles").alias("bucket")).drop("shingles")
    counts = postings.groupBy("bucket").agg(
        count("*").alias("uses"), _has_multiple_components()
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("uses"), "bucket")
    ranked = postings.join(stage(counts.filter("spans")), "bucket")
    ranked = ranked.withColumn("rest", row_number().over(frequency_window))
    can_match = similarity.reached(
        col("rest"), col("size"), greatest("rest", "smallest")
    )
    return ranked.filter(can_match).select("bucket", "node", "size", "rest")


def _merge_remaining_components(
    nodes: DataFrame, roots: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Update `roots` with the edges between the components of the unresolved nodes.

    Centres are chosen from outside a bucket's largest component. The bucket is resolved once they
    have all been processed, which avoids comparisons within a large group of near-duplicates.
    """
    members = _build_prefix_filter_buckets(nodes, similarity, stage)
    centres_per_bucket = _FIRST_STARS
    while True:
        members = stage(_add_component(members.drop("component", "largest"), roots))
        component_sizes = (
            members.groupBy("bucket", "component").count().groupBy("bucket")
        )
        largest = max_by("component", struct("count", "component")).alias("largest")
        unresolved_buckets = stage(
            component_sizes.agg(largest, _has_multiple_components())
            .filter("spans")
            .drop("spans")
        )
        if unresolved_buckets.isEmpty():
            return roots
        members = stage(members.join(unresolved_buckets, "bucket"))

        rank = row_number().over(Window.partitionBy("bucket").orderBy("node"))
        centres = members.filter("component != largest").withColumn("turn", rank)
        centres = centres.filter(col("turn") <= centres_per_bucket).select(
            "bucket", struct("*").alias("hub")
        )
        centres, centre = stage(centres), col("hub")
        can_match = similarity.reached(
            least("rest", centre["rest"]), col("size"), centre["size"]
        )
        candidates = (
            members.join(centres, "bucket")
            .filter("component != hub.component")
            .filter(can_match)
        )
        endpoints = (greatest("node", centre["node"]), least("node", centre["node"]))
        edges = stage(
            _verify_candidate_pairs(
                candidates.select(*endpoints).toDF("node", "centre"), nodes, similarity
            )
        )
        if not edges.isEmpty():
            roots = find_component_roots(roots.union(edges), "node", "root")
        members = members.join(
            centres.select("bucket", "hub.node"), ["bucket", "node"], "anti"
        )
        centres_per_bucket = min(4 * centres_per_bucket, _MOST_STARS)
