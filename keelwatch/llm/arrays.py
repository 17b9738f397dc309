"""NumPy views of Arrow text columns, for vectorised processing of document batches."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
# Added to each row's text size, so that a batch of empty texts is also bounded.
ROW_OVERHEAD_BYTES = 256

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
WHITESPACE = b" \t\n\v\f\r"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run over which all keys are constant."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose sizes sum to at most `limit`, excluding each slice's last element."""
    starts, _ = find_runs(sizes_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_by_text_size(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES, limit
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into batches of about `limit` bytes of `text`. Individual texts are never split."""
    for batch in batches:
        for row_slice in slice_by_text_size(batch["text"], limit):
            yield batch[row_slice]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and their offsets into it. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. The inverse of `to_byte_buffer`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract the given byte ranges into a binary array."""
    return from_byte_buffer(
        data[concat_ranges(starts, ends - starts)], sizes_to_offsets(ends - starts)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def build_normalization_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps each separator to a space."""
    return bytes(
        ord(" ") if byte in separators else byte for byte in bytes(range(256)).lower()
    )


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts. Word `i` is `data[starts[i]:ends[i]]`, and text `t` begins at word `bounds[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, normalization_table: bytes) -> "Words":
        """Tokenise non-null texts on the bytes that a table from `build_normalization_table` maps to spaces."""
        raw, offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        data = np.frombuffer(raw.tobytes().translate(normalization_table), np.uint8)
        word_boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, offsets),
            hash_ranges(data, starts, ends),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every `width`-word shingle. Shingles never span texts."""
        start_indices = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return start_indices, self.hash_at(start_indices, width)

    def hash_at(self, start_indices: np.ndarray, width: int) -> np.ndarray:
        hashes = np.full(len(start_indices), width, np.uint64)
        for offset in range(width):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset:][start_indices]
        return mix64(hashes)

    def phrases(self, start_indices: np.ndarray, end_indices: np.ndarray) -> pa.Array:
        """Return the normalised text of each word range, with one or more spaces between words."""
        return extract_byte_ranges(
            self.data, self.starts[start_indices], self.ends[end_indices - 1]
        ).cast(pa.binary())


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range by summing the hashes of its eight-byte chunks."""
    windows = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[positions] & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)])
            + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
        )

    sizes = ends - starts
    hashes = hash_chunks(starts, sizes)
    multi_chunk_indices = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[multi_chunk_indices] - 1) >> 3
    range_indices = np.repeat(multi_chunk_indices, extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    np.add.at(
        hashes,
        range_indices,
        hash_chunks(
            starts[range_indices] + chunk_offsets, sizes[range_indices] - chunk_offsets
        ),
    )
    return hashes
