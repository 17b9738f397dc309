"""Pack many small records into one compressed shuffle payload.

Each shuffled row has about 30 bytes of overhead. Operators that emit a record per word, or per few bytes of text,
therefore send one payload per destination for each batch of documents.
"""

from collections.abc import Iterator

import numpy as np
import zstandard

from keelwatch.llm.arrays import find_runs


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress integer columns of any lengths, splitting each into byte planes for a better compression ratio."""
    compressor = zstandard.ZstdCompressor(level=3).compressobj()
    columns = [column.astype("<u8", order="C") for column in columns]
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    header = np.array([len(columns), *map(len, columns), *widths], "<i8")
    parts = [compressor.compress(header.tobytes())]
    for column, width in zip(columns, widths, strict=True):
        byte_matrix = column.view(np.uint8).reshape(len(column), 8)
        for plane in range(width):
            parts.append(compressor.compress(byte_matrix[:, plane].tobytes()))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Decompress a `compress_columns` payload into int64 columns. Unsigned values keep their bit patterns."""
    raw = zstandard.ZstdDecompressor().decompressobj().decompress(parcel)
    num_columns = int.from_bytes(raw[:8], "little")
    lengths, widths = (
        np.frombuffer(raw, "<i8", 2 * num_columns, 8).reshape(2, num_columns).tolist()
    )
    offset, columns = 8 + 16 * num_columns, []
    for length, width in zip(lengths, widths, strict=True):
        byte_matrix = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            byte_matrix[:, plane] = np.frombuffer(raw, np.uint8, length, offset)
            offset += length
        columns.append(byte_matrix.view("<i8").ravel())
    return columns


def pack_bytes(data: np.ndarray | bytes) -> bytes:
    return zstandard.compress(data, level=5)


def unpack_bytes(parcel: bytes) -> bytes:
    return zstandard.decompress(parcel)


def group_by_destination(destinations: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each destination with the indices of its records in ascending order."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    for start, size in zip(*find_runs(destinations[order]), strict=True):
        yield int(destinations[order[start]]), order[start : start + size]
