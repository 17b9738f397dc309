"""Exact substring deduplication across documents, using a depth-limited suffix sort.

A full suffix array sorts entire suffixes, but finding duplicates of `window` bytes only requires their first
`window` bytes. Most-significant-digit radix passes refine groups of suffixes to that depth, and the remaining
groups are exactly the duplicate windows.

Equal windows must first be shuffled to the same task. Each window is bucketed by its minimizer, the smallest hash
of any 12-byte substring in it. Adjacent windows usually share a minimizer and are shuffled as one segment, which
keeps the uncompressed shuffle under 4x the text size instead of 50x. Hashes are only used for partitioning;
equality is checked on the bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.arrays import (
    BLOCK_BYTES,
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    ROW_OVERHEAD_BYTES,
    from_byte_buffer,
    rebatch_by_size,
    sizes_to_offsets,
    to_byte_buffer,
    extract_byte_ranges,
    to_list_array,
    sliding_uint64,
    slice_by_size,
    concat_ranges,
    find_runs,
)
from keelwatch.llm.corpus import texts_by_id
from keelwatch.llm.parcels import (
    group_by_destination,
    compress_columns,
    pack_bytes,
    unpack,
    unpack_bytes,
)
from keelwatch.llm.routes import Routes

MINIMIZER_BYTES = 12
WINDOWS_AT_ONCE = 1 << 17
SUFFIXES_AT_ONCE = 1 << 17
# Segments are buffered up to this size, then deduplicated map-side and emitted to the shuffle.
GATHERED_BYTES = 30 << 20


def remove_repeats(
    docs: DataFrame, *, window: int = 50, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Remove from each `text` every `window`-byte substring that also occurs in a document with a smaller `doc_id`.

    Windows are matched against the original input and may overlap. Repeats confined to one document are kept.
    Returns `doc_id`, `n_bytes`, `spans` (the maximal removed byte ranges) and `kept`, which is binary because a
    span may split a multi-byte character. Each task sorts about `bucket_bytes` of segments at a time.

    Null text is treated as empty, and text shorter than a window is unchanged. Documents are deduplicated as in
    `one_row_per_id`, and other columns are ignored. Text is never truncated. Empty input gives empty output.
    """
    texts = texts_by_id(docs)
    repeated_spans = _find_repeated_spans(texts, window, bucket_bytes)
    spans_by_doc = repeated_spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    texts_with_size = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    compressed_texts = texts_with_size.mapInArrow(
        _compress_texts, "doc_id long, text binary, n_bytes long"
    )
    return compressed_texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans, schema
    )


def find_duplicate_suffixes(
    digits: np.ndarray,
    suffixes: np.ndarray,
    doc_ids: np.ndarray,
    group_ids: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return the suffixes whose first `depth` bytes match a suffix in the same group with a smaller document id.

    `digits` is `sliding_uint64` of the text, and `group_ids` must be ascending. Each pass sorts on a key that packs
    the group id with as many of the next bytes as fit. Groups confined to a single document are pruned.
    """
    sorted_depth = 0
    while sorted_depth < depth and len(suffixes):
        digit_bytes = min(
            depth - sorted_depth, (63 - int(group_ids[-1]).bit_length()) // 8
        )
        digit = digits[suffixes + sorted_depth].byteswap() >> np.uint64(
            64 - 8 * digit_bytes
        )
        keys = group_ids << 8 * digit_bytes | digit.view(np.int64)
        order = np.argsort(keys, kind="stable")
        sizes, is_shared = _find_shared_runs(keys[order], doc_ids[order])
        order = order[np.repeat(is_shared, sizes)]
        suffixes = suffixes[order]
        doc_ids = doc_ids[order]
        group_ids = np.repeat(np.arange(is_shared.sum()), sizes[is_shared])
        sorted_depth += digit_bytes
    starts, sizes = find_runs(group_ids)
    return suffixes[doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)]


@dataclass(frozen=True)
class Segments:
    """Substrings whose windows all share a minimizer, with their document ids and start offsets."""

    docs: np.ndarray
    starts: np.ndarray
    texts: pa.Array

    @classmethod
    def joined(cls, parts: list["Segments"]) -> "Segments":
        doc_ids, starts, texts = zip(
            *((part.docs, part.starts, part.texts) for part in parts), strict=True
        )
        return cls(
            np.concatenate(doc_ids), np.concatenate(starts), pa.concat_arrays(texts)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(to_byte_buffer(self.texts)[1])

    def take(self, rows: np.ndarray) -> "Segments":
        return Segments(self.docs[rows], self.starts[rows], self.texts.take(rows))

    def copies(self) -> np.ndarray:
        """Return a mask of segments that exactly duplicate a segment with a smaller document id.

        These are always removed, so only the earliest occurrence is needed for further matching.
        """
        codes = self.texts.dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, self.docs)
        return self.docs > min_doc_ids[codes]

    def single_windows(self, window: int) -> "Segments":
        data, offsets = to_byte_buffer(self.texts)
        counts = self.sizes - window + 1
        positions = concat_ranges(offsets[:-1], counts)
        return Segments(
            np.repeat(self.docs, counts),
            concat_ranges(self.starts, counts),
            extract_byte_ranges(data, positions, positions + window),
        )


def _find_repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    def estimate_loads(batch: pa.RecordBatch) -> Iterator[tuple]:
        # Cap the load: a long segment repeats a few windows, so shuffling them individually would not reduce skew.
        for segments, keys in _split_into_segments(
            np.arange(len(batch)), batch["text"], window
        ):
            yield keys, segments.docs, np.where(
                segments.copies(), 0, np.minimum(segments.sizes, 2 * window)
            )

    routes = Routes.estimate(texts, estimate_loads, bucket_bytes)

    def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, keys, buffered_bytes = [], [], 0
        for batch in batches:
            for segments, minimizers in _split_into_segments(
                batch["doc_id"].to_numpy(), batch["text"], window
            ):
                parts.append(segments)
                keys.append(minimizers)
                buffered_bytes += segments.texts.nbytes
                if buffered_bytes > GATHERED_BYTES:
                    yield from _partition_segments(
                        _concat_and_clear(parts), np.concatenate(keys), routes, window
                    )
                    keys, buffered_bytes = [], 0
        if parts:
            yield from _partition_segments(
                _concat_and_clear(parts), np.concatenate(keys), routes, window
            )

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payloads = (payload for batch in batches for payload in batch.to_pylist())
        for doc_ids, starts, ends in _find_bucket_spans(
            payloads, window, 2 * bucket_bytes
        ):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts.astype(np.int32),
                    "end": ends.astype(np.int32),
                }
            )

    # Map-side deduplication depends on which segments are buffered together, so a retry must see the same row order.
    payloads_df = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_payloads, "bucket int, places binary, texts binary"
    )
    buckets = payloads_df.repartitionById(routes.buckets, "bucket").groupBy("bucket")
    return buckets.applyInArrow(sort_bucket, "doc_id long, start int, end int")


def _split_into_segments(
    doc_ids: np.ndarray, texts: pa.Array, window: int
) -> Iterator[tuple[Segments, np.ndarray]]:
    """Yield segments and their minimizers, covering every window of the texts exactly once."""
    data, offsets = to_byte_buffer(texts)
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    split_points = np.union1d(offsets, start_limits)
    for chunk_start in range(0, len(data) - window + 1, WINDOWS_AT_ONCE):
        keys = _compute_minimizers(
            data[chunk_start : chunk_start + WINDOWS_AT_ONCE + window - 1], window
        )
        chunk_end = chunk_start + len(keys)
        starts = np.union1d(
            chunk_start + find_runs(keys)[0],
            split_points[
                slice(*np.searchsorted(split_points, [chunk_start, chunk_end]))
            ],
        )
        ends = np.append(starts[1:], chunk_end) + window - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < start_limits[rows]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        rows = rows[in_bounds]
        yield Segments(
            doc_ids[rows],
            starts - offsets[rows],
            extract_byte_ranges(data, starts, ends),
        ), keys[starts - chunk_start]


def _compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Compute each window's minimizer, using a sliding minimum whose range doubles on each pass."""
    ngram_bytes = min(MINIMIZER_BYTES, window)
    packed = sliding_uint64(data) & LOW_BYTE_MASKS[min(ngram_bytes, 8)]
    tail_offset = max(ngram_bytes - 8, 0)
    n_ngrams = len(data) - ngram_bytes + 1
    hashes = packed[:n_ngrams] * GOLDEN_GAMMA
    hashes ^= hashes >> np.uint64(32)
    hashes += packed[tail_offset : tail_offset + n_ngrams]
    hashes *= GOLDEN_GAMMA
    covered_bytes = ngram_bytes
    while covered_bytes < window:
        step = min(covered_bytes - ngram_bytes + 1, window - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes += step
    return hashes


def _partition_segments(
    segments: Segments, keys: np.ndarray, routes: Routes, window: int
) -> Iterator[pa.RecordBatch]:
    """Partition segments into buckets by minimizer.

    A minimizer at the boundary of a common passage remains a hot key after deduplication, because the surrounding
    text differs in each document. Its windows are partitioned individually, by a hash of the whole window.
    """
    is_duplicate = segments.copies()
    is_hot = routes.is_hot(keys) & ~is_duplicate
    yield _build_bucket_payloads(
        segments, np.flatnonzero(~is_hot), keys, is_duplicate, routes
    )
    hot_rows = np.flatnonzero(is_hot)
    for chunk in slice_by_size(
        segments.sizes[hot_rows], GATHERED_BYTES // window // 8 + 1
    ):
        hot_windows = segments.take(hot_rows[chunk]).single_windows(window)
        digits = sliding_uint64(to_byte_buffer(hot_windows.texts)[0])
        hashes = np.zeros(len(hot_windows.docs), np.uint64)
        for offset in range(0, window, 8):
            hashes = hashes * GOLDEN_GAMMA + (
                digits[offset::window] & LOW_BYTE_MASKS[min(window - offset, 8)]
            )
        yield _build_bucket_payloads(
            hot_windows, np.arange(len(hashes)), hashes, hot_windows.copies(), routes
        )


def _build_bucket_payloads(
    segments: Segments,
    rows: np.ndarray,
    keys: np.ndarray,
    is_duplicate: np.ndarray,
    routes: Routes,
) -> pa.RecordBatch:
    """Build one payload per bucket for `rows`. Known duplicates omit their text and are bucketed by document id."""
    buckets = routes.bucket_of(
        np.where(is_duplicate, segments.docs.view(np.uint64), keys)[rows]
    )
    sizes, payloads = segments.sizes, []
    for bucket, bucket_rows in group_by_destination(buckets):
        bucket_rows = rows[bucket_rows]
        doc_ids = segments.docs[bucket_rows]
        texts = segments.texts.take(bucket_rows[~is_duplicate[bucket_rows]])
        metadata = compress_columns(
            doc_ids[:1],
            np.diff(doc_ids),
            segments.starts[bucket_rows],
            sizes[bucket_rows],
            is_duplicate[bucket_rows],
        )
        payloads.append((bucket, metadata, pack_bytes(to_byte_buffer(texts)[0])))
    payload_type = pa.struct(
        {"bucket": pa.int32(), "places": pa.binary(), "texts": pa.binary()}
    )
    return pa.RecordBatch.from_struct_array(pa.array(payloads, payload_type))


def _find_bucket_spans(
    payloads: Iterable[dict], window: int, compaction_bytes: int
) -> Iterator[tuple]:
    """Yield one bucket's spans to remove, deduplicating the buffer each time it grows by `compaction_bytes`."""
    parts, added_bytes = [], 0
    for payload in payloads:
        first_doc_id, doc_id_deltas, starts, sizes, duplicate_flags = unpack(
            payload["places"]
        )
        doc_ids = np.cumsum(np.concatenate([first_doc_id, doc_id_deltas]))
        is_duplicate = duplicate_flags > 0
        if is_duplicate.any():
            yield doc_ids[is_duplicate], starts[is_duplicate], (starts + sizes)[
                is_duplicate
            ]
        doc_ids = doc_ids[~is_duplicate]
        starts = starts[~is_duplicate]
        sizes = sizes[~is_duplicate]
        parts.append(
            Segments(
                doc_ids,
                starts,
                from_byte_buffer(
                    unpack_bytes(payload["texts"]), sizes_to_offsets(sizes)
                ),
            )
        )
        added_bytes += sizes.sum()
        if added_bytes > compaction_bytes:
            segments = _concat_and_clear(parts)
            is_duplicate = segments.copies()
            yield segments.docs[is_duplicate], segments.starts[is_duplicate], (
                segments.starts + segments.sizes
            )[is_duplicate]
            parts = [segments.take(np.flatnonzero(~is_duplicate))]
            added_bytes = 0
    yield from _find_spans_by_suffix_sort(_concat_and_clear(parts), window)


def _find_spans_by_suffix_sort(segments: Segments, window: int) -> Iterator[tuple]:
    """Yield a bucket's duplicate spans by radix sorting its suffixes, with the minimizer as the first digit."""
    data, offsets = to_byte_buffer(segments.texts)
    keys = np.zeros(len(segments.docs), np.uint64)
    for chunk in slice_by_size(np.diff(offsets), WINDOWS_AT_ONCE):
        starts = offsets[chunk]
        keys[chunk] = _compute_minimizers(
            data[starts[0] : starts[-1] + window], window
        )[starts - starts[0]]
    order = np.argsort(keys)
    sizes, is_shared = _find_shared_runs(keys[order], segments.docs[order])
    order = order[np.repeat(is_shared, sizes)]
    sizes = sizes[is_shared]
    counts = np.diff(offsets)[order] - window + 1
    group_offsets = sizes_to_offsets(sizes)
    digits = sliding_uint64(data)
    suffix_counts = np.diff(sizes_to_offsets(counts)[group_offsets])
    for chunk in slice_by_size(suffix_counts, SUFFIXES_AT_ONCE):
        row_slice = slice(group_offsets[chunk.start], group_offsets[chunk.stop])
        suffixes = concat_ranges(offsets[order[row_slice]], counts[row_slice])
        doc_ids = np.repeat(segments.docs[order[row_slice]], counts[row_slice])
        group_ids = np.repeat(np.arange(chunk.stop - chunk.start), suffix_counts[chunk])
        duplicates = np.sort(
            find_duplicate_suffixes(digits, suffixes, doc_ids, group_ids, window)
        )
        rows = np.searchsorted(offsets, duplicates, "right") - 1
        run_starts, run_lengths = find_runs(
            duplicates - np.arange(len(duplicates)), rows
        )
        starts = (
            duplicates[run_starts]
            - offsets[rows[run_starts]]
            + segments.starts[rows[run_starts]]
        )
        yield segments.docs[rows[run_starts]], starts, starts + run_lengths + window - 1


def _find_shared_runs(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each run of equal keys and whether it spans multiple documents."""
    starts, sizes = find_runs(keys)
    doc_changes = np.concatenate([[0], np.cumsum(doc_ids[1:] != doc_ids[:-1])])
    return sizes, doc_changes[starts] != doc_changes[starts + sizes - 1]


def _concat_and_clear(parts: list[Segments]) -> Segments:
    """Concatenate `parts` and clear the list to release their memory before the result is processed."""
    combined = Segments.joined(parts)
    parts.clear()
    pa.default_memory_pool().release_unused()
    return combined


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans and merge adjacent or overlapping ones per document. Assumes each text is under 2 ** 32 bytes."""
    unique_ids, rows = np.unique(doc_ids, return_inverse=True)
    starts = np.sort(rows << 32 | starts)
    ends = np.sort(rows << 32 | ends)
    has_gap = starts[1:] > ends[:-1]
    starts = np.append(starts[:1], starts[1:][has_gap])
    ends = np.append(ends[:-1][has_gap], ends[-1:])
    return unique_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _transform_text_column(
    batch: pa.RecordBatch, transform: Callable[[bytes], bytes]
) -> pa.RecordBatch:
    texts = pa.array(
        map(transform, batch["text"].cast(pa.binary()).to_pylist()), pa.binary()
    )
    return batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts before the join with their spans. Shuffle compression alone would leave them 50% larger."""
    return (
        _transform_text_column(batch, pack_bytes) for batch in rebatch_by_size(batches)
    )


def _decompress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress texts in batches sized by uncompressed bytes, since repetitive text can compress 10,000x."""
    for batch in batches:
        for chunk in slice_by_size(
            batch["n_bytes"].to_numpy() + ROW_OVERHEAD_BYTES, BLOCK_BYTES
        ):
            yield _transform_text_column(batch[chunk], unpack_bytes)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _decompress_texts(batches):
        data, offsets = to_byte_buffer(batch["text"])
        rows = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
        )
        rows, starts, ends = _merge_spans(
            rows, *(field.to_numpy() for field in batch["spans"].flatten().flatten())
        )
        split_points = np.stack(
            [offsets[rows] + starts, offsets[rows] + ends], axis=1
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(split_points) + 1) % 2 == 0,
            np.diff(split_points, prepend=0, append=len(data)),
        )
        span_offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                    span_offsets,
                ),
                "kept": from_byte_buffer(
                    data[keep_mask],
                    offsets - sizes_to_offsets(ends - starts)[span_offsets],
                ).cast(pa.binary()),
            }
        )
