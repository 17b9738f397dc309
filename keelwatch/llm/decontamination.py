"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, and a document can contain the window only if it contains all
of them. Under any ordering, the first shingle alone is therefore a valid prefix filter, and ordering by corpus
frequency minimises false positives (Chaudhuri, Ganti and Kaushik, 2006). Document shingles are joined to these
prefixes, filtered by length and position, and then verified word by word.

The corpus is scanned twice and never shuffled; only the excerpts around candidate matches are. The benchmark stays a
DataFrame throughout, so it can be of any size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.arrays import (
    Words,
    rebatch_by_size,
    sizes_to_offsets,
    build_normalization_table,
    to_list_array,
    sizes_to_parent_indices,
    concat_ranges,
)
from keelwatch.llm.columns import let, prefix_scan, total
from keelwatch.llm.corpus import one_row_per_id, texts_by_id, text_or_empty
from keelwatch.llm.sieve import Sieve
from keelwatch.operators.scratch import checkpoint, checkpoint_with_metrics
from keelwatch.operators.skew import join_dimension

# A word is a run of ASCII alphanumeric or non-ASCII characters.
NORMALIZATION_TABLE = build_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
SHINGLE_WORDS = 4
CANDIDATE_SCHEMA = "doc_id long, n_words long, shingle long, position long, excerpt_start long, excerpt binary"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_share: float = 0.05,
) -> DataFrame:
    """Measure the overlap between each document (`doc_id`, `text`) and the benchmark items (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Matching ignores ASCII
    case and punctuation. Returns `doc_id`, `n_words`, `n_hit` (words covered by a matching window), `hits` (the
    matches, as word ranges), `item_ids` (sorted) and `contaminated` (true if matches cover at least one word and at
    least `min_share` of all words).

    Null and empty texts have no words, so they never match. Items with a null id can match but aren't listed, and
    duplicate items count once. Documents are deduplicated with `one_row_per_id`. Other columns are ignored. Texts
    are never truncated. An empty corpus produces no rows, and an empty benchmark produces no matches.
    """
    texts = texts_by_id(docs)
    windows, metrics = checkpoint_with_metrics(
        _build_benchmark_windows(benchmark, window_words), widths=F.collect_set("width")
    )
    widths = sorted(metrics["widths"] or [])
    prefixes = checkpoint(_select_rarest_shingles(windows, texts, widths))
    candidates = checkpoint(
        _find_candidate_matches(
            texts, Sieve.of(prefixes, "shingle"), widths, window_words
        )
    )

    start = F.col("position") - F.col("offset")
    is_long_enough = F.col("n_words") >= F.size("words")
    is_in_bounds = (start >= F.col("excerpt_start")) & (
        start + F.size("words") <= F.col("n_words")
    )
    aligned_words = F.slice(
        _split_words("excerpt"),
        (start - F.col("excerpt_start") + 1).cast("int"),
        F.size("words"),
    )
    hit = F.struct(
        start.cast("int").alias("start"),
        (start + F.size("words")).cast("int").alias("end"),
    )
    matches = (
        candidates.join(prefixes, "shingle")
        .filter(F.when(is_long_enough & is_in_bounds, aligned_words == F.col("words")))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(hit)).alias("hits"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    hits, item_ids = (F.coalesce(name, F.array()) for name in ("hits", "item_ids"))
    return (
        candidates.filter(F.col("shingle").isNull())
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            _covered_length(hits).alias("n_hit"),
            hits.alias("hits"),
            item_ids.alias("item_ids"),
        )
        .withColumn(
            "contaminated",
            (F.col("n_hit") > 0) & (F.try_divide("n_hit", "n_words") >= min_share),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Apply `one_row_per_id` and drop documents flagged by `find_contamination`, leaving the rest unchanged."""
    contaminated_ids = checkpoint(
        find_contamination(docs, benchmark, **options)
        .filter("contaminated")
        .select("doc_id")
    )
    return one_row_per_id(docs).join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Build each item's sliding windows, as `words` and as `shingles` of `width` words.

    A window shorter than `SHINGLE_WORDS` becomes a single shingle.
    """

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = Words.of(batch["text"], NORMALIZATION_TABLE)
            lengths = np.minimum(words.counts, window_words)
            for length in np.unique(lengths[lengths > 0]).tolist():
                window_counts = np.where(
                    lengths == length, words.counts - length + 1, 0
                )
                starts = concat_ranges(words.bounds[:-1], window_counts)
                width = min(length, SHINGLE_WORDS)
                shingle_counts = np.full(len(starts), length - width + 1)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(
                            sizes_to_parent_indices(window_counts)
                        ),
                        "words": words.phrases(starts, starts + length),
                        "width": np.full(len(starts), width),
                        "shingles": to_list_array(
                            words.hash_at(
                                concat_ranges(starts, shingle_counts), width
                            ).view(np.int64),
                            sizes_to_offsets(shingle_counts),
                        ),
                    }
                )

    items = benchmark.select("item_id", text_or_empty().alias("text"))
    schema = f"item_id {dict(items.dtypes)['item_id']}, words binary, width long, shingles array<long>"
    return items.mapInArrow(generate_windows, schema).withColumn(
        "words", _split_words("words")
    )


def _select_rarest_shingles(
    windows: DataFrame, texts: DataFrame, widths: list[int]
) -> DataFrame:
    """Select each window's rarest `shingle` and its `offset`. Drop windows with a shingle absent from the corpus."""
    window_shingles = windows.select(
        "item_id", "words", F.posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = Sieve.of(window_shingles, "shingle")

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = Words.of(batch["text"], NORMALIZATION_TABLE)
            for width in widths:
                _, hashes = words.shingles(width)
                shingles, counts = np.unique(
                    hashes[bloom_filter.passes(hashes)], return_counts=True
                )
                yield pa.record_batch(
                    {"shingle": shingles.view(np.int64), "occurrences": counts}
                )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, occurrences long"
    )
    corpus_counts = partial_counts.groupBy("shingle").agg(
        F.sum("occurrences").alias("occurrences")
    )
    sort_key = F.struct(
        F.zeroifnull("occurrences").alias("occurrences"), "shingle", "offset"
    )
    return (
        join_dimension(window_shingles, corpus_counts, "shingle")
        .groupBy("item_id", "words")
        .agg(F.min(sort_key).alias("rarest"))
        .filter("rarest.occurrences > 0")
        .select("item_id", "words", "rarest.shingle", "rarest.offset")
    )


def _find_candidate_matches(
    texts: DataFrame, prefix_filter: Sieve, widths: list[int], window_words: int
) -> DataFrame:
    """Return one row per candidate prefix match with its excerpt, plus one row per document with a null `shingle`."""

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        col_names = [field.split()[0] for field in CANDIDATE_SCHEMA.split(",")]
        for batch in rebatch_by_size(batches):
            words = Words.of(batch["text"], NORMALIZATION_TABLE)
            nulls = pa.nulls(len(batch), pa.int64())
            null_excerpts = pa.nulls(len(batch), pa.binary())
            yield pa.record_batch(
                [batch["doc_id"], words.counts, nulls, nulls, nulls, null_excerpts],
                col_names,
            )
            for width in widths:
                shingle_starts, hashes = words.shingles(width)
                is_candidate = prefix_filter.passes(hashes)
                shingle_starts = shingle_starts[is_candidate]
                hashes = hashes[is_candidate].view(np.int64)
                doc_indices = np.searchsorted(words.bounds, shingle_starts, "right") - 1
                context_words = window_words - width if width == SHINGLE_WORDS else 0
                doc_starts = words.bounds[doc_indices]
                excerpt_starts = np.maximum(shingle_starts - context_words, doc_starts)
                excerpts = words.phrases(
                    excerpt_starts,
                    np.minimum(
                        shingle_starts + width + context_words,
                        words.bounds[doc_indices + 1],
                    ),
                )
                columns = [
                    batch["doc_id"].take(doc_indices),
                    words.counts[doc_indices],
                    hashes,
                    shingle_starts - doc_starts,
                    excerpt_starts - doc_starts,
                ]
                yield pa.record_batch([*columns, excerpts], col_names)

    return texts.mapInArrow(probe_batches, CANDIDATE_SCHEMA)


def _split_words(col_name: str) -> Column:
    return F.split(F.col(col_name).cast("string"), " +")


def _covered_length(hits: Column) -> Column:
    """Return the total length covered by the sorted ranges, counting overlaps once."""

    def get_non_overlapping_lengths(running_max_end: Column) -> Column:
        return F.transform(
            hits,
            lambda hit, index: F.greatest(
                hit["end"] - F.greatest(hit["start"], running_max_end[index]), F.lit(0)
            ),
        )

    return total(let(prefix_scan(hits["end"], F.greatest), get_non_overlapping_lengths))
