"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Documents with the same shingle multiset are collapsed into one node.
2. BagMinHash signatures are split into LSH bands, and nodes that match on a band share a bucket.
3. Each bucket member is verified only against the bucket's most central member. This resolves a cluster of near
   duplicates of any size with about one comparison per member.
4. A bucket that still spans several clusters may contain more edges. Its members go through an exact similarity
   join on their rarest shingles, so documents that only share a passage are never paired.

Every edge is verified on the full multisets, and no connection between nodes that share a bucket is missed.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.llm.arrays import rebatch_by_size, sizes_to_offsets, to_list_array
from keelwatch.llm.bag_minhash import Bags, band_keys
from keelwatch.llm.components import connected_components, with_roots
from keelwatch.llm.corpus import one_row_per_id, texts_by_id
from keelwatch.llm.sieve import Sieve, apply_bloom_filter
from keelwatch.operators.ordering import first_per_group
from keelwatch.operators.scratch import checkpoint
from keelwatch.operators.skew import join_dimension

# Bounds are relaxed by this amount so that rounding never excludes a pair exactly at the threshold.
TOLERANCE = 1e-9


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_slots: int = 4,
) -> DataFrame:
    """Return each `doc_id` with its `class_id`, the smallest id in its connected component of similar texts.

    Texts are split on whitespace and ASCII-lowercased. Two texts are similar if the weighted Jaccard similarity of
    their shingle multisets is at least `threshold`. With the defaults, the probability that such a pair shares no
    LSH bucket is below one in twenty million.

    A text shorter than a shingle counts as one shingle, so all null, empty and blank texts form one cluster.
    Documents are deduplicated as in `one_row_per_id`, and other columns are ignored. Texts are never truncated,
    and empty input gives empty output.
    """
    texts = texts_by_id(docs)
    sketches = checkpoint(_compute_sketches(texts, shingle_words, bands, band_slots))
    members = checkpoint(
        _get_shared_bucket_members(first_per_group(sketches, ["digest"], ["doc_id"]))
    )
    bags = checkpoint(
        _build_shingle_multisets(
            texts, members.select("node").distinct(), shingle_words
        )
    )

    components = connected_components(
        _verified(_pair_with_bucket_centres(members), bags, threshold)
    )
    unresolved_bags = _join_multisets(_find_unresolved_nodes(members, components), bags)
    extra_edges = _verified(
        _find_pairs_by_prefix_filter(unresolved_bags, threshold), bags, threshold
    )
    components = connected_components(
        components.toDF("node", "other").unionByName(extra_edges)
    )

    representatives = sketches.groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = join_dimension(
        sketches.select("doc_id", "digest"), representatives, "digest"
    )
    return with_roots(nodes, components).select(
        "doc_id", F.col("root").alias("class_id")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each cluster found by `cluster_near_duplicates`."""
    duplicate_ids = checkpoint(
        cluster_near_duplicates(docs, **options)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    return one_row_per_id(docs).join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, bands: int, band_slots: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches):
            bags = Bags.of(chunk["text"], shingle_words)
            elements, keys = bags.units(), band_keys(
                bags.signatures(bands * band_slots), bands
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": [
                        xxhash.xxh3_128_digest(elements[start:end])
                        for start, end in pairwise(sizes_to_offsets(bags.sizes))
                    ],
                    "buckets": to_list_array(
                        keys.ravel(), bands * np.arange(len(chunk) + 1)
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, digest binary, buckets array<long>"
    )


def _get_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, estimating each node's `centrality` as the total size of those it is in."""
    members = nodes.select(
        F.col("doc_id").alias("node"), F.explode("buckets").alias("bucket")
    )
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    centrality = F.sum("members").over(Window.partitionBy("node"))
    return join_dimension(members, bucket_sizes, "bucket", "inner").withColumn(
        "centrality", centrality
    )


def _build_shingle_multisets(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Build the shingle multisets of the given nodes, encoded as sets in the `units` column."""
    node_filter = Sieve.of(nodes, "node")

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(
            batch.filter(node_filter.passes(batch["doc_id"].to_numpy()))
            for batch in batches
        ):
            bags = Bags.of(chunk["text"], shingle_words)
            elements = to_list_array(
                bags.units().view(np.int64), sizes_to_offsets(bags.sizes)
            )
            yield pa.record_batch({"node": chunk["doc_id"], "units": elements})

    return texts.mapInArrow(shingle_batches, "node long, units array<long>")


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    centres = members.groupBy("bucket").agg(
        F.max_by("node", F.struct("centrality", "node")).alias("other")
    )
    return (
        join_dimension(members, centres, "bucket")
        .filter("node != other")
        .select("node", "other")
        .distinct()
    )


def _verified(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that meet `threshold`.

    High-degree nodes are joined last, when the rows are wide enough for Spark to detect and split skewed partitions.
    """
    overlap = F.size(F.array_intersect("units", "other_units"))
    is_similar = (
        overlap
        >= (threshold / (1 + threshold)) * (F.size("units") + F.size("other_units"))
        - TOLERANCE
    )
    pairs = checkpoint(pairs)
    other_bags = apply_bloom_filter(bags.toDF("other", "other_units"), pairs, "other")
    return (
        _join_multisets(pairs, bags)
        .join(other_bags, "other")
        .filter(is_similar)
        .select("node", "other")
    )


def _join_multisets(rows: DataFrame, bags: DataFrame) -> DataFrame:
    return rows.join(apply_bloom_filter(bags, rows, "node"), "node")


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return `node` and `root` for members of multi-cluster buckets, skipping two-node buckets as already compared."""
    labeled_members = with_roots(members.filter("members > 2"), components)
    mixed_buckets = (
        labeled_members.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return checkpoint(
        join_dimension(labeled_members, mixed_buckets, "bucket", "left_semi")
        .select("node", "root")
        .distinct()
    )


def _find_pairs_by_prefix_filter(bags: DataFrame, threshold: float) -> DataFrame:
    """Find all cross-cluster candidate pairs using prefix and positional filtering (Xiao et al., 2008).

    Elements are ordered by the number of clusters that contain them. The overlap of two bags is at most the suffix
    length (`reach`) at their first shared element, in either bag. Similar bags overlap by at least `overlap_ratio`
    of their combined size, so their `slack` values (`reach - 2 * overlap_ratio * size`) have a non-negative sum.
    """
    overlap_ratio = threshold / (1 + threshold) - TOLERANCE
    elements = bags.select(
        "node", "root", F.size("units").alias("size"), F.explode("units").alias("unit")
    )
    cluster_counts = (
        elements.groupBy("unit")
        .agg(F.count_distinct("root").alias("classes"))
        .filter("classes > 1")
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("classes"), F.desc("unit"))
    )
    prefixes = checkpoint(
        join_dimension(elements, cluster_counts, "unit", "inner")
        .withColumn("reach", suffix_length)
        .filter(F.col("reach") >= (threshold - TOLERANCE) * F.col("size"))
        .select(
            "unit",
            "root",
            "node",
            "size",
            "reach",
            (F.col("reach") - 2 * overlap_ratio * F.col("size")).alias("slack"),
        )
    )
    other_prefixes = prefixes.filter("slack >= 0").toDF(
        "unit", *(f"other_{name}" for name in prefixes.columns[1:])
    )

    # Join to clusters before expanding to their members, so pairs within a cluster are never generated.
    cluster_bounds = other_prefixes.groupBy("unit", "other_root").agg(
        F.max("other_slack").alias("best_slack")
    )
    cluster_matches = join_dimension(prefixes, cluster_bounds, "unit", "inner").filter(
        "root != other_root and slack + best_slack >= 0"
    )
    return (
        cluster_matches.join(other_prefixes, ["unit", "other_root"])
        .filter(
            F.least("reach", "other_reach")
            >= overlap_ratio * (F.col("size") + F.col("other_size"))
        )
        .select(
            F.greatest("node", "other_node").alias("node"),
            F.least("node", "other_node").alias("other"),
        )
        .distinct()
    )
