"""Byte-level byte-pair encoding (BPE) and decoding, implemented as SQL on an in-memory DuckDB per task.

Each word starts as one row per byte, holding its token and the next token. Each iteration of a recursive CTE joins
the rows to the merge table and merges every word's leftmost lowest-ranked pair, until no mergeable pairs remain.
Decoding joins token ids to their bytes and concatenates them in order. Spark distributes the partitions, and no
shuffle is needed.
"""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    to_list_array,
    sizes_to_parent_indices,
    slice_by_size,
    concat_ranges,
    slice_by_text_size,
)
from keelwatch.llm.corpus import text_or_empty, with_fields
from keelwatch.llm.word_cache import WordCache
from keelwatch.llm.word_splitting import Splitter, make_word_splitter

# Pre-tokenizer of the common 50,000-token byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query runs one iteration per merge, so its cost is quadratic in word length. Longer words are rare and fall
# back to a heap-based implementation of the same merge rule.
MAX_QUERY_WORD_BYTES = 256
BLOCK_BYTES = 4 << 20
ROWS_PER_QUERY = 250_000
WORD_END = -1

MERGE_SQL = f"""
WITH RECURSIVE steps(word, place, token, follower, is_final) AS (
    SELECT word, place, token, follower, false FROM letters
    UNION ALL (
        WITH live AS NOT MATERIALIZED (SELECT word, place, token, follower FROM steps WHERE NOT is_final),
        best AS (
            SELECT word, min(rank * {MAX_QUERY_WORD_BYTES} + place) AS choice
            FROM live JOIN merges ON head = token AND tail = follower
            GROUP BY word
        ),
        chosen AS (
            SELECT word, choice // {MAX_QUERY_WORD_BYTES} AS rank, choice % {MAX_QUERY_WORD_BYTES} AS spot FROM best
        )
        SELECT word, if(place > spot, place - 1, place), if(place = spot + 1, rank, token),
               if(place = spot - 1, rank, follower), rank IS NULL
        FROM live LEFT JOIN chosen USING (word)
        WHERE place IS DISTINCT FROM spot
    )
)
SELECT word, token FROM steps WHERE is_final ORDER BY word, place
"""

DECODE_SQL = """
SELECT sequence, unhex(string_agg(vocabulary.hex, '' ORDER BY place)) AS decoded
FROM tokens JOIN vocabulary USING (token)
GROUP BY sequence
"""


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's `tokens` table (token, hex), `merges` table (head, tail, rank) and word splitter `split`."""

    tokens: pa.Table
    merges: pa.Table
    byte_tokens: np.ndarray
    split: Splitter

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary that uses each token's rank as its id.

        Any two tokens that concatenate to another token form a merge. Every single byte must be a token.
        """
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        return cls(
            pa.table(
                {
                    "token": pa.array(ranks.values(), pa.int32()),
                    "hex": [token.hex() for token in ranks],
                }
            ),
            pa.table(
                [*np.array(merges, np.int32).reshape(-1, 3).T], ["head", "tail", "rank"]
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            make_word_splitter(pattern),
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local file with one Base64-encoded token and its rank per line. Executors don't need the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `token_ids` with the BPE encoding of each row's `text`. There are no special tokens.

    Null or empty text produces an empty array. Rows are encoded independently, so duplicates are preserved and other
    columns are unconstrained. Letter and number character classes follow the installed tiktoken version. Texts and
    words are never truncated, and empty input produces empty output.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with Codec(vocabulary) as codec:
            yield from codec.encode(batches)

    return docs.withColumn("token_ids", encode_udf(text_or_empty()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded` with the bytes decoded from each row's `token_ids`.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with Codec(vocabulary) as codec:
            yield from map(codec.decode, batches)

    return df.withColumn("decoded", decode_udf(F.col("token_ids").cast("array<int>")))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute `decode(encode(docs))` using one Python process per task instead of two."""

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with Codec(vocabulary) as codec:
            for ids in codec.encode(batches):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["token_ids", "decoded"]
                )

    return with_fields(docs, round_trip_udf(text_or_empty()))


class Codec:
    """A per-task BPE encoder and decoder that owns a DuckDB connection and caches encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary.merges).create("merges")
        self._database.from_arrow(vocabulary.tokens).create("vocabulary")

    def __enter__(self) -> "Codec":
        return self

    def __exit__(self, *_) -> None:
        self._database.close()

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        cache = WordCache(self._encode_words)
        for texts in batches:
            for chunk in slice_by_text_size(texts, BLOCK_BYTES):
                yield cache.encode(self._vocabulary.split(texts[chunk]))

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        parent_indices = sizes_to_parent_indices(
            sequences.value_lengths().fill_null(0).to_numpy()
        )
        ids = sequences.flatten()
        parts_by_sequence = [[] for _ in range(len(sequences))]
        for start in range(0, len(ids), ROWS_PER_QUERY):
            chunk = slice(start, start + ROWS_PER_QUERY)
            positions = np.arange(len(parent_indices[chunk]), dtype=np.int32)
            result = self._query(
                DECODE_SQL,
                "tokens",
                sequence=parent_indices[chunk],
                place=positions,
                token=ids[chunk],
            )
            for sequence, decoded in zip(
                result["sequence"].to_pylist(),
                result["decoded"].to_pylist(),
                strict=True,
            ):
                parts_by_sequence[sequence].append(decoded)
        null_mask = sequences.is_null().to_numpy(zero_copy_only=False)
        null_mask[
            parent_indices[
                ~np.isin(ids.fill_null(-1), self._vocabulary.tokens["token"])
            ]
        ] = True
        return pa.array(
            [b"".join(parts) for parts in parts_by_sequence],
            pa.binary(),
            mask=null_mask,
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        data, offsets = to_byte_buffer(pa.array(words, pa.string()))
        byte_tokens = to_list_array(self._vocabulary.byte_tokens[data], offsets)
        sizes = np.diff(offsets)
        short_indices = np.flatnonzero(sizes <= MAX_QUERY_WORD_BYTES)
        long_indices = np.flatnonzero(sizes > MAX_QUERY_WORD_BYTES)
        encoded = [
            self._contract(byte_tokens.take(short_indices[chunk]))
            for chunk in slice_by_size(sizes[short_indices], ROWS_PER_QUERY)
        ]
        encoded.append(
            pa.array(
                [
                    self._contract_long(word)
                    for word in byte_tokens.take(long_indices).to_pylist()
                ],
                byte_tokens.type,
            )
        )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([short_indices, long_indices]))
        )

    def _contract(self, words: pa.ListArray) -> pa.ListArray:
        sizes = words.value_lengths().to_numpy()
        word_indices = sizes_to_parent_indices(sizes).astype(np.int32)
        positions = concat_ranges(np.zeros_like(sizes), sizes).astype(np.int32)
        tokens = words.flatten().to_numpy()
        next_tokens = np.where(
            np.roll(positions, -1) > 0, np.roll(tokens, -1), WORD_END
        )
        result = self._query(
            MERGE_SQL,
            "letters",
            word=word_indices,
            place=positions,
            token=tokens,
            follower=next_tokens,
        )
        return to_list_array(
            result["token"].to_numpy(),
            sizes_to_offsets(np.bincount(result["word"], minlength=len(words))),
        )

    def _contract_long(self, tokens: list[int | None]) -> list[int]:
        tokens = [None, *tokens, None]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))
        heap = []

        def get_merge_rank(pos: int) -> int | None:
            return self._merge_ranks.get((tokens[pos], tokens[next_pos[pos]]))

        def push_pairs(*positions: int) -> None:
            for pos in positions:
                if (rank := get_merge_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_pairs(*range(1, len(tokens) - 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_merge_rank(pos) == rank:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos], next_pos[pos] = (
                    rank,
                    None,
                    next_pos[right_pos],
                )
                prev_pos[next_pos[right_pos]] = pos
                push_pairs(prev_pos[pos], pos)
        return [token for token in tokens if token is not None]

    @cached_property
    def _merge_ranks(self) -> dict[tuple[int, int], int]:
        heads, tails, ranks = self._vocabulary.merges.to_pydict().values()
        return dict(zip(zip(heads, tails, strict=True), ranks, strict=True))

    def _query(
        self, statement: str, table_name: str, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        self._database.register(table_name, pa.table(columns))
        return self._database.sql(statement).to_arrow_table()
