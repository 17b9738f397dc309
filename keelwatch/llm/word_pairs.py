"""Partition the bigrams of a corpus into buckets, along with their counts and document ids."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from keelwatch.llm.arrays import (
    GOLDEN_GAMMA,
    WHITESPACE,
    Words,
    rebatch_by_size,
    build_normalization_table,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
    find_runs,
)
from keelwatch.llm.parcels import group_by_destination, compress_columns, unpack
from keelwatch.llm.routes import Routes

NORMALIZATION_TABLE = build_normalization_table(WHITESPACE)
# The end-of-text token. As a context it marks the start of a text.
BOUNDARY_TOKEN = 0
BLOCK_BYTES = 12 << 20


def pair_loads(block: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each token's context key and bigram key with weight 0.5, so the total load equals the token count."""
    words, row_indices = _tokenize(block)
    contexts = np.roll(words, 1)
    yield np.concatenate(
        [_context_keys(contexts), _pair_keys(contexts, words)]
    ), np.tile(row_indices, 2), 0.5


def partition_bigrams(
    batches: Iterator[pa.RecordBatch], routes: Routes
) -> Iterator[pa.RecordBatch]:
    """Convert rows of `doc_id`, `text` and `trains` into one compressed payload per block and bucket."""
    for block in rebatch_by_size(batches, BLOCK_BYTES):
        buckets, payloads = zip(*_build_bucket_payloads(block, routes), strict=True)
        yield pa.record_batch(
            {"home": pa.array(buckets, pa.int32()), "pairs": payloads}
        )


@dataclass(frozen=True)
class Pairs:
    """A bucket's distinct bigrams, as indices into its contexts and words, with training counts in `customers`.

    `shared_keys` lists the keys also counted in other buckets: all words, then hot contexts, then hot bigrams.
    """

    bucket: int
    context: np.ndarray
    word: np.ndarray
    customers: np.ndarray
    word_count: int
    hot_contexts: np.ndarray
    hot_pairs: np.ndarray
    shared_keys: np.ndarray
    pair_of_entry: np.ndarray

    @classmethod
    def of(cls, payloads: pa.Table, routes: Routes) -> "Pairs":
        unpacked = [unpack(payload.as_py())[:5] for payload in payloads["pairs"]]
        contexts, context_codes = _unify_dictionaries(
            [(columns[0], columns[1]) for columns in unpacked]
        )
        words, word_codes = _unify_dictionaries(
            [(columns[2], np.cumsum(columns[3])) for columns in unpacked]
        )
        train_counts = np.concatenate([columns[4] for columns in unpacked])
        del unpacked
        pair_codes, pair_of_entry = np.unique(
            context_codes * len(words) + word_codes, return_inverse=True
        )
        context_codes, word_codes = np.divmod(pair_codes, len(words))
        context_keys = _context_keys(contexts)
        pair_keys = _pair_keys(contexts[context_codes], words[word_codes])
        hot_contexts = np.flatnonzero(routes.is_hot(context_keys))
        hot_pairs = np.flatnonzero(routes.is_hot(pair_keys))
        shared_keys = np.concatenate(
            [words, context_keys[hot_contexts], pair_keys[hot_pairs]]
        )
        pair_counts = np.bincount(pair_of_entry, train_counts).astype(np.int64)
        bucket = payloads["home"][0].as_py()
        return cls(
            bucket,
            context_codes,
            word_codes,
            pair_counts,
            len(words),
            hot_contexts,
            hot_pairs,
            shared_keys,
            pair_of_entry,
        )

    def by_context(self, counts: np.ndarray) -> np.ndarray:
        return np.bincount(self.context, counts).astype(np.int64)

    def by_shared_key(self, counts: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(self.word, counts).astype(np.int64)
        return np.concatenate(
            [
                word_counts,
                self.by_context(counts)[self.hot_contexts],
                counts[self.hot_pairs],
            ]
        )

    def context_totals(
        self, counts: np.ndarray, shared_totals: np.ndarray
    ) -> np.ndarray:
        """Return corpus-wide totals per context, given this bucket's counts and the global totals per shared key."""
        totals = self.by_context(counts)
        totals[self.hot_contexts] = shared_totals[self.word_count :][
            : len(self.hot_contexts)
        ]
        return totals

    def pair_totals(self, counts: np.ndarray, shared_totals: np.ndarray) -> np.ndarray:
        totals = counts.copy()
        totals[self.hot_pairs] = shared_totals[
            self.word_count + len(self.hot_contexts) :
        ]
        return totals

    def by_document(
        self, payloads: pa.Table, *pair_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of documents with tokens in this bucket, and each per-bigram value summed over those tokens."""
        doc_ids, sums, offset = [], [], 0
        for payload in payloads["pairs"]:
            occurrence_counts, doc_indices, doc_id_deltas = unpack(payload.as_py())[5:]
            pair_indices = np.repeat(
                self.pair_of_entry[offset : offset + len(occurrence_counts)],
                occurrence_counts,
            )
            doc_ids.append(np.cumsum(doc_id_deltas))
            sums.append(
                [
                    np.bincount(doc_indices, values[pair_indices])
                    for values in pair_values
                ]
            )
            offset += len(occurrence_counts)
        return np.concatenate(doc_ids), np.concatenate(sums, axis=1, dtype=float)


def _tokenize(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and row indices. Texts end in `BOUNDARY_TOKEN`, so a context is always the previous token."""
    hashes, counts = [], []
    for batch in rebatch_by_size([block]):
        words = Words.of(batch["text"], NORMALIZATION_TABLE)
        hashes.append(np.insert(words.hashes, words.bounds[1:], BOUNDARY_TOKEN))
        counts.append(words.counts + 1)
    return np.concatenate(hashes), sizes_to_parent_indices(
        np.concatenate(counts)
    ).astype(np.int32)


def _build_bucket_payloads(
    block: pa.RecordBatch, routes: Routes
) -> Iterator[tuple[int, bytes]]:
    """Yield each bucket's compressed entries. An entry is a bigram, its training count and the rows it occurs in.

    A hot bigram's entry holds only the count, and each occurrence becomes a separate entry bucketed by document id.
    """
    tokens, row_indices = _tokenize(block)
    vocabulary, tokens = np.unique(tokens, return_inverse=True)
    tokens = tokens * len(vocabulary) + np.roll(tokens, 1)
    order = np.argsort(tokens)
    tokens, row_indices, doc_ids = (
        tokens[order],
        row_indices[order],
        block["doc_id"].to_numpy(),
    )
    starts, sizes = find_runs(tokens)
    train_counts = np.add.reduceat(
        block["trains"].to_numpy(zero_copy_only=False)[row_indices],
        starts,
        dtype=np.int32,
    )
    buckets, is_hot = _assign_buckets(
        *(vocabulary[codes] for codes in np.divmod(tokens[starts], len(vocabulary))),
        routes
    )

    hot_occurrences = concat_ranges(starts[is_hot], sizes[is_hot])
    insert_at = np.repeat(np.flatnonzero(is_hot), sizes[is_hot])
    buckets = np.insert(
        buckets, insert_at, routes.bucket_of(doc_ids[row_indices[hot_occurrences]])
    )
    starts, train_counts = np.insert(starts, insert_at, hot_occurrences), np.insert(
        train_counts, insert_at, 0
    )
    sizes = np.insert(np.where(is_hot, 0, sizes), insert_at, 1)

    for bucket, entry_indices in group_by_destination(buckets):
        word_codes, context_codes = np.divmod(
            tokens[starts[entry_indices]], len(vocabulary)
        )
        contexts, context_codes = np.unique(context_codes, return_inverse=True)
        words, word_codes = np.unique(word_codes, return_inverse=True)
        distinct_rows, doc_indices = np.unique(
            row_indices[concat_ranges(starts[entry_indices], sizes[entry_indices])],
            return_inverse=True,
        )
        entries = (
            vocabulary[contexts],
            context_codes,
            vocabulary[words],
            np.diff(word_codes, prepend=0),
            train_counts[entry_indices],
        )
        yield bucket, compress_columns(
            *entries,
            sizes[entry_indices],
            doc_indices,
            np.diff(doc_ids[distinct_rows], prepend=0)
        )


def _assign_buckets(
    words: np.ndarray, contexts: np.ndarray, routes: Routes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's bucket and whether the bigram is a hot key."""
    context_keys = _context_keys(contexts)
    pair_keys = _pair_keys(contexts, words)
    return routes.bucket_of(
        np.where(routes.is_hot(context_keys), pair_keys, context_keys)
    ), routes.is_hot(pair_keys)


def _unify_dictionaries(
    encoded: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge dictionary-encoded arrays, returning one sorted dictionary and all codes remapped to it."""
    dictionary, inverse = np.unique(
        np.concatenate([values for values, _ in encoded]).view(np.uint64),
        return_inverse=True,
    )
    mappings = np.split(inverse, np.cumsum([len(values) for values, _ in encoded])[:-1])
    return dictionary, np.concatenate(
        [mapping[codes] for mapping, (_, codes) in zip(mappings, encoded, strict=True)]
    )


def _context_keys(contexts: np.ndarray) -> np.ndarray:
    return mix64(contexts + GOLDEN_GAMMA)


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(_context_keys(contexts) + words)
