"""Store token ids as length-delimited, checksummed records, with an index for random access.

A folder contains `shard-<n>.records` files, range-partitioned and sorted by `doc_id`, and a Parquet table named
`index`. All integers are little-endian. The record layout is

    payload length (8 bytes) | masked CRC-32 of the length (4) | payload | masked CRC-32 of the payload (4)

where the payload is `doc_id` (8 bytes, signed), the byte width of a token id (1), and the token ids.
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelwatch.llm.arrays import (
    rebatch_by_size,
    sizes_to_offsets,
    to_list_array,
    slice_by_size,
    find_runs,
)
from keelwatch.llm.corpus import texts_by_id
from keelwatch.llm.word_cache import WordCache
from keelwatch.operators.skew import join_summary
from keelwatch.sources.files import HadoopFileSystem

LENGTH_BYTES, CHECKSUM_BYTES = 8, 4
PAYLOAD_HEADER_FORMAT = "<qB"
# Standard CRC masking constant. Masking prevents data with embedded checksums from producing a fixed CRC.
MASK_DELTA = 0xA282EAD8
INDEX_SCHEMA = "doc_id long, shard long, offset long, length long, token_offset long, n_tokens long"

BLOCK_BYTES = 4 << 20
WORDS_PER_CALL = 256


class CorruptRecord(ValueError):
    """Raised when a record is truncated, fails a checksum or doesn't match its index entry."""


def write_records(
    docs: DataFrame,
    tokenizer_file: str | Path,
    folder: str,
    *,
    end_id: int,
    by_word: bool = False,
    shard_bytes: int = 96 << 20,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the records and index to `folder`, which must not exist.

    `tokenizer_file` is a local file in the `tokenizers` library format. `by_word` caches the encoding of each distinct
    word, and is only valid if the tokenizer splits on whitespace and discards it. Each shard covers about `shard_bytes`
    of text and is moved to its final path only when complete, so task retries are safe. The index is written last.

    Null or empty text produces a record containing only `end_id`. Documents are deduplicated as in `one_row_per_id`,
    and other columns are ignored. Empty input gives an empty index and no shards. Text is never split across records.
    """
    spark = docs.sparkSession
    hadoop_fs = HadoopFileSystem(spark, folder)
    if hadoop_fs.exists(folder):
        raise FileExistsError(folder)
    hadoop_fs.make_folder(folder)
    base_uri = _resolve_uri(spark, folder)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_size(batches, BLOCK_BYTES)
        if (first_batch := next(rebatched, None)) is None:
            return
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        task = TaskContext.get()
        encode = (
            _make_word_encoder(tokenizer) if by_word else _make_text_encoder(tokenizer)
        )
        end_token = np.array(
            [end_id],
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4",
        )
        arrow_fs, path = FileSystem.from_uri(_shard_uri(base_uri, task.partitionId()))
        temp_path = f"{path}.{task.taskAttemptId()}.draft"
        offset = 0
        token_offset = 0
        with arrow_fs.open_output_stream(temp_path) as stream:
            for batch in chain([first_batch], rebatched):
                encoded = encode(batch["text"])
                ids, bounds = (
                    encoded.flatten().to_numpy().astype(end_token.dtype),
                    encoded.offsets.to_numpy(),
                )
                sequences = (
                    np.concatenate([ids[start:end], end_token])
                    for start, end in pairwise(bounds.tolist())
                )
                records = list(map(frame, batch["doc_id"].to_pylist(), sequences))
                stream.write(b"".join(records))
                offsets = offset + sizes_to_offsets(list(map(len, records)))
                token_offsets = token_offset + sizes_to_offsets(np.diff(bounds) + 1)
                offset, token_offset = offsets[-1], token_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), task.partitionId()),
                        "offset": offsets[:-1],
                        "length": np.diff(offsets),
                        "token_offset": token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                    }
                )
        arrow_fs.move(temp_path, path)

    texts = texts_by_id(docs)
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + LENGTH_BYTES)).first()[0] or 1
    )
    sorted_texts = texts.repartitionByRange(
        math.ceil(total_bytes / shard_bytes), "doc_id"
    ).sortWithinPartitions("doc_id")
    sorted_texts.mapInArrow(write_shard, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's `doc_id`, `shard`, `offset`, `length`, `n_tokens` and global token offset (`start`)."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_starts = index.groupBy("shard").agg(
        F.zeroifnull(F.sum(F.sum("n_tokens")).over(preceding_shards)).alias("start")
    )
    joined = join_summary(index, shard_starts, ["shard"])
    return joined.withColumn("start", F.col("start") + F.col("token_offset")).drop(
        "token_offset"
    )


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Shuffle the index for one training epoch, in an order determined only by `seed`."""
    return index.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")


def read_records(index: DataFrame, folder: str, *, packed: bool = False) -> DataFrame:
    """Read and verify the records referenced by rows from `read_index`, preserving row order.

    Returns `doc_id`, `start` and `token_ids`, which is an array or, if `packed`, a buffer of 32-bit integers.
    """
    base_uri = _resolve_uri(index.sparkSession, folder)

    def fetch_token_ids(entries: pa.RecordBatch) -> Iterator[np.ndarray]:
        shards, offsets, doc_ids = (
            entries[name].to_numpy() for name in ("shard", "offset", "doc_id")
        )
        for run_start, run_length in zip(*find_runs(shards), strict=True):
            arrow_fs, path = FileSystem.from_uri(
                _shard_uri(base_uri, shards[run_start])
            )
            with arrow_fs.open_input_file(path) as stream:
                for row in range(run_start, run_start + run_length):
                    stream.seek(offsets[row])
                    doc_id, ids = next(scan(stream), (None, None))
                    if doc_id != doc_ids[row]:
                        raise CorruptRecord(
                            f"{path} lacks document {doc_ids[row]} at byte {offsets[row]}"
                        )
                    yield ids

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(batch["length"].to_numpy(), BLOCK_BYTES):
                sequences = [ids.astype("<i4") for ids in fetch_token_ids(batch[chunk])]
                ids = pa.array(
                    [ids.tobytes() for ids in sequences] if packed else sequences
                )
                yield batch[chunk].select(["doc_id", "start"]).append_column(
                    "token_ids", ids
                )

    return index.mapInArrow(
        read_partition,
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}",
    )


def frame(doc_id: int, ids: np.ndarray) -> bytes:
    payload = struct.pack(PAYLOAD_HEADER_FORMAT, doc_id, ids.itemsize) + ids.tobytes()
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def scan(stream: BinaryIO) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(doc_id, ids)` for each record from the current stream position. Data loaders can use this without Spark."""
    while header := stream.read(LENGTH_BYTES + CHECKSUM_BYTES):
        length = int.from_bytes(_verified(header, LENGTH_BYTES), "little")
        payload = _verified(stream.read(length + CHECKSUM_BYTES), length)
        doc_id, bytes_per_id = struct.unpack_from(PAYLOAD_HEADER_FORMAT, payload)
        yield doc_id, np.frombuffer(
            payload, f"<u{bytes_per_id}", offset=struct.calcsize(PAYLOAD_HEADER_FORMAT)
        )


def _verified(data: bytes, length: int) -> bytes:
    if data[length:] != _masked_checksum(data[:length]):
        raise CorruptRecord("A record is cut short or fails its checksum")
    return data[:length]


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return (((checksum >> 15 | checksum << 17) + MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        CHECKSUM_BYTES, "little"
    )


def _make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    def encode(texts: pa.Array) -> pa.ListArray:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    return encode


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    def encode_words(words: list[bytes]) -> pa.ListArray:
        ids, token_counts = [], []
        for start in range(0, len(words), WORDS_PER_CALL):
            word_batch = [
                word.decode(errors="replace")
                for word in words[start : start + WORDS_PER_CALL]
            ]
            encoding = tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(word_batch))
            )
        return to_list_array(
            np.array(ids, np.int32), sizes_to_offsets(np.concatenate(token_counts))
        )

    cache = WordCache(encode_words)
    return lambda texts: cache.encode(
        text.split() for text in texts.cast(pa.binary()).to_pylist()
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    return quote(HadoopFileSystem(spark, folder).qualified(folder), safe="/:@").replace(
        "s3a://", "s3://", 1
    )


def _shard_uri(base_uri: str, shard: int) -> str:
    return f"{base_uri}/shard-{shard:08d}.records"
