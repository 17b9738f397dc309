"""Score documents with a hierarchical Pitman-Yor bigram language model trained on the corpus itself.

The model uses the Chinese restaurant process (CRP) representation. Each context word has a CRP whose customers are
the tokens that follow it. Each table in those CRPs is a customer in one shared parent CRP, whose base distribution
is uniform over the vocabulary plus one unknown word. The model is never pruned, broadcast or collected.

Bigrams are shuffled once, into buckets by context. Gibbs sampling then alternates between two Spark stages. In the
first, each bucket resamples its table counts using the parent counts from the previous exchange. In the second,
keyed by word, table counts are aggregated and the parent is resampled. Only per-word counts pass between the two.
The final sweeps are kept as samples, and a token's probability is its predictive probability averaged over them.

To handle skew, a hot context is salted across all buckets by the following word, and a hot bigram by document.
Their counts are aggregated along with the word counts, so every prediction uses exact totals.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from keelwatch.llm.corpus import one_row_per_id, text_or_empty
from keelwatch.llm.parcels import group_by_destination, compress_columns, unpack
from keelwatch.llm.routes import Routes
from keelwatch.llm.seating import PitmanYor
from keelwatch.llm.word_pairs import Pairs, pair_loads, partition_bigrams

# `seating` holds a bucket's local table counts, which are returned unchanged with the response to its `counts`.
MESSAGE_TYPE = pa.struct(
    {
        "bucket": pa.int32(),
        "shard": pa.int32(),
        "counts": pa.binary(),
        "seating": pa.binary(),
    }
)
MESSAGE_SCHEMA = "bucket int, shard int, counts binary, seating binary"
# `overall` holds the vocabulary size and token count, then per-sample table totals for all contexts and the parent.
RESPONSE_SCHEMA = f"{MESSAGE_SCHEMA}, overall array<long>"
SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"

# Fixed-point units for shuffling partial scores. Integers are more compact than floats and sum the same in any order.
BASE_UNIT, SCORE_UNIT = -(2.0**-34), -(2.0**-22)


@dataclass(frozen=True)
class SamplerConfig:
    """Priors for both levels and the Gibbs schedule: `rounds` of `sweeps` each, with the last round kept as samples."""

    contexts: PitmanYor = PitmanYor(discount=0.8, strength=10.0)
    parent: PitmanYor = PitmanYor(discount=0.6, strength=10.0)
    rounds: int = 2
    sweeps: int = 3
    seed: int = 0


def score_documents(
    docs: DataFrame,
    is_training: Column,
    *,
    sampler: SamplerConfig = SamplerConfig(),
    bucket_tokens: int = 3_000_000,
) -> DataFrame:
    """Train on the rows where `is_training` is true and score the `text` of all rows.

    Texts are split on whitespace, ASCII-lowercased and terminated with an end token. The result has `doc_id`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (corpus-wide), `base_score` (the log10
    probability under an add-one unigram baseline), `score` (the log10 probability under the model) and
    `perplexity`. To score held-out texts against a corpus, add them to it with `is_training` false.

    A null or empty text has only the end token, and a null `is_training` counts as false. Without training rows,
    every token is unknown and both scores are 0. Documents are deduplicated with `one_row_per_id`, and scores
    are deterministic. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    input_columns = [
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        is_training.eqNullSafe(True).alias("trains"),
    ]
    texts = one_row_per_id(docs.select(*input_columns))
    routes = Routes.estimate(texts, pair_loads, bucket_tokens)

    def repartition_and_group(messages: DataFrame, partition_col: str) -> GroupedData:
        return messages.repartitionById(routes.buckets, partition_col).groupBy(
            partition_col
        )

    buckets = repartition_and_group(
        texts.mapInArrow(
            lambda batches: partition_bigrams(batches, routes), "home int, pairs binary"
        ),
        "home",
    )

    def initialize_table_counts(payloads: pa.Table) -> pa.Table:
        pairs = Pairs.of(payloads, routes)
        return _emit_bucket_counts(
            pairs, [np.minimum(pairs.customers, 1)], np.zeros(2, np.int64), routes
        )

    def exchange_counts(bucket_counts: DataFrame, round_index: int):
        responses = repartition_and_group(bucket_counts, "shard").applyInArrow(
            lambda group: _reduce_shard_counts(group, sampler, round_index),
            RESPONSE_SCHEMA,
        )
        sums = (
            responses.select(F.posexplode("overall"))
            .groupBy("pos")
            .agg(F.sum("col").alias("total"))
        )
        global_totals = sums.agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
        ).scalar()
        return buckets.cogroup(
            repartition_and_group(
                responses.withColumn("overall", global_totals), "bucket"
            )
        )

    def make_resampler(round_index: int):
        return lambda payloads, responses: _resample_bucket(
            Pairs.of(payloads, routes), responses, routes, sampler, round_index
        )

    cogrouped = exchange_counts(
        buckets.applyInArrow(initialize_table_counts, MESSAGE_SCHEMA), 0
    )
    for round_index in range(1, sampler.rounds + 1):
        cogrouped = exchange_counts(
            cogrouped.applyInArrow(make_resampler(round_index), MESSAGE_SCHEMA),
            round_index,
        )
    partial_scores = cogrouped.applyInArrow(
        lambda payloads, responses: _score_bucket(payloads, responses, routes, sampler),
        MESSAGE_SCHEMA,
    )
    scores = repartition_and_group(partial_scores, "shard").applyInArrow(
        _sum_partial_scores, SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


@dataclass(frozen=True)
class Totals:
    """Counts available to a bucket after an exchange. Arrays have one row per sample, except the customer `counts`.

    `counts`, `tables` and `parent_tables` are corpus-wide, with one column per shared key in the bucket. A word's
    table count across all contexts is its customer count in the parent. `seating` holds the table counts of the
    bucket's local bigrams.
    """

    counts: np.ndarray
    tables: np.ndarray
    parent_tables: np.ndarray
    seating: np.ndarray
    words: int
    tokens: int
    all_tables: np.ndarray
    all_parent_tables: np.ndarray

    @classmethod
    def of(cls, pairs: Pairs, responses: pa.Table, routes: Routes) -> "Totals":
        by_shard = {response["shard"]: response for response in responses.to_pylist()}
        repeated_pair_tables = unpack(
            next(
                response["seating"]
                for response in by_shard.values()
                if response["seating"]
            )
        )
        local_tables = np.tile(
            np.minimum(pairs.customers, 1), (len(repeated_pair_tables), 1)
        )
        local_tables[:, pairs.customers > 1] = repeated_pair_tables
        columns = np.empty(
            (1 + 2 * len(local_tables), len(pairs.shared_keys)), np.int64
        )
        for shard, indices in group_by_destination(routes.bucket_of(pairs.shared_keys)):
            columns[:, indices] = unpack(by_shard[shard]["counts"])
        global_totals = np.array(responses["overall"][0].as_py())
        return cls(
            columns[0],
            *np.split(columns[1:], 2),
            local_tables,
            *global_totals[:2],
            *np.split(global_totals[2:], 2),
        )

    def word_probabilities(
        self, pairs: Pairs, parent: PitmanYor, sample: int
    ) -> np.ndarray:
        word_counts = (
            counts[sample, : pairs.word_count]
            for counts in (self.tables, self.parent_tables)
        )
        return parent.predict(
            *word_counts,
            self.all_tables[sample],
            self.all_parent_tables[sample],
            1 / (self.words + 1),
        )


def _resample_bucket(
    pairs: Pairs,
    responses: pa.Table,
    routes: Routes,
    sampler: SamplerConfig,
    round_index: int,
) -> pa.Table:
    """Resample a bucket's table counts. A hot context's counts in other buckets stay at their last reported values."""
    totals = Totals.of(pairs, responses, routes)
    rng = np.random.default_rng([sampler.seed, round_index, 1, pairs.bucket])
    parent_probs = totals.word_probabilities(pairs, sampler.parent, -1)[pairs.word]
    samples = [totals.seating[-1]]
    remote_tables = pairs.context_totals(
        samples[-1], totals.tables[-1]
    ) - pairs.by_context(samples[-1])
    for _ in range(sampler.sweeps):
        new_table_weights = sampler.contexts.draw_openness(
            remote_tables + pairs.by_context(samples[-1]), rng
        )
        samples.append(
            sampler.contexts.draw_tables(
                pairs.customers, new_table_weights[pairs.context] * parent_probs, rng
            )
        )
    retained_samples = samples[1:] if round_index == sampler.rounds else samples[-1:]
    return _emit_bucket_counts(
        pairs,
        retained_samples,
        np.array([totals.words, totals.all_parent_tables[-1]]),
        routes,
    )


def _emit_bucket_counts(
    pairs: Pairs, samples: list[np.ndarray], parent_totals: np.ndarray, routes: Routes
) -> pa.Table:
    """Emit the bucket's customer and table counts per shared key, as one message per aggregating shard."""
    counts = np.stack(
        [pairs.by_shared_key(column) for column in [pairs.customers, *samples]]
    )
    local_state = compress_columns(*(tables[pairs.customers > 1] for tables in samples))
    messages = []
    for shard, indices in group_by_destination(routes.bucket_of(pairs.shared_keys)):
        payload = compress_columns(
            parent_totals,
            pairs.shared_keys[indices],
            indices < pairs.word_count,
            *counts[:, indices],
        )
        messages.append(
            (pairs.bucket, shard, payload, None if messages else local_state)
        )
    return pa.Table.from_struct_array(pa.array(messages, MESSAGE_TYPE))


def _reduce_shard_counts(
    bucket_counts: pa.Table, sampler: SamplerConfig, round_index: int
) -> pa.Table:
    """Sum one shard's counts by key, resample its words' parent tables, and return the totals for each bucket's keys.

    Only the first response carries the shard's contribution to the `overall` totals.
    """
    messages = bucket_counts.to_pylist()
    parent_totals, *columns = zip(
        *(unpack(message["counts"]) for message in messages), strict=True
    )
    split_offsets = np.cumsum([len(keys) for keys in columns[0]])[:-1]
    keys, is_word, *counts = map(np.concatenate, columns)
    _, first_indices, key_indices = np.unique(
        keys, return_index=True, return_inverse=True
    )
    totals = np.stack([np.bincount(key_indices, column) for column in counts]).astype(
        np.int64
    )
    word_totals, (vocab_size, num_parent_tables) = (
        totals * is_word[first_indices],
        parent_totals[0],
    )

    # All shards hold parts of the same parent CRP, so they must draw the same new-table weight.
    shared_rng = np.random.default_rng([sampler.seed, round_index, 2])
    shard_rng = np.random.default_rng(
        [sampler.seed, round_index, 3, messages[0]["shard"]]
    )
    parent_tables = np.minimum(word_totals[1:], 1)
    for sample in range(len(parent_tables) if round_index else 0):
        new_table_weights = np.full(
            len(first_indices),
            sampler.parent.draw_openness(num_parent_tables, shared_rng)
            / (vocab_size + 1),
        )
        parent_tables[sample] = sampler.parent.draw_tables(
            word_totals[1 + sample], new_table_weights, shard_rng
        )

    for message, indices in zip(
        messages, np.split(key_indices, split_offsets), strict=True
    ):
        message["counts"] = compress_columns(
            *totals[:, indices], *parent_tables[:, indices]
        )
    shard_totals = np.concatenate(
        [
            [np.count_nonzero(word_totals[0])],
            word_totals.sum(axis=1),
            parent_tables.sum(axis=1),
        ]
    )
    overall = pa.array([shard_totals, *[None] * (len(messages) - 1)])
    return pa.Table.from_struct_array(pa.array(messages, MESSAGE_TYPE)).append_column(
        "overall", overall
    )


def _score_bucket(
    payloads: pa.Table, responses: pa.Table, routes: Routes, sampler: SamplerConfig
) -> pa.Table:
    """Score one bucket's tokens and emit per-document partial sums, sharded by document id."""
    pairs = Pairs.of(payloads, routes)
    totals = Totals.of(pairs, responses, routes)
    score = np.log10(
        sum(_predict_probabilities(pairs, totals, sampler)) / len(totals.seating)
    )
    counts = totals.counts[pairs.word]
    base_score = np.log10((counts + 1) / (totals.tokens + totals.words + 1))
    doc_ids, sums = pairs.by_document(
        payloads, counts >= 0, counts == 0, base_score / BASE_UNIT, score / SCORE_UNIT
    )
    order, messages = np.argsort(doc_ids), []
    doc_ids = doc_ids[order]
    sums = np.rint(sums[:, order]).astype(np.int64)
    for shard, indices in group_by_destination(routes.bucket_of(doc_ids)):
        payload = compress_columns(
            np.array([totals.tokens]),
            np.diff(doc_ids[indices], prepend=0),
            *sums[:, indices],
        )
        messages.append((pairs.bucket, shard, payload, None))
    return pa.Table.from_struct_array(pa.array(messages, MESSAGE_TYPE))


def _sum_partial_scores(shares: pa.Table) -> pa.Table:
    train_tokens, doc_id_deltas, *columns = zip(
        *map(unpack, shares["counts"].to_pylist()), strict=True
    )
    doc_ids, doc_indices = np.unique(
        np.concatenate([np.cumsum(deltas) for deltas in doc_id_deltas]),
        return_inverse=True,
    )
    n_tokens, n_unknown, base_score, score = (
        np.bincount(doc_indices, np.concatenate(column)) for column in columns
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": n_tokens.astype(np.int64),
            "n_known": (n_tokens - n_unknown).astype(np.int64),
            "train_tokens": np.repeat(train_tokens[0], len(doc_ids)),
            "base_score": base_score * BASE_UNIT,
            "score": score * SCORE_UNIT,
        }
    )


def _predict_probabilities(
    pairs: Pairs, totals: Totals, sampler: SamplerConfig
) -> Iterator[np.ndarray]:
    pair_counts = pairs.pair_totals(pairs.customers, totals.counts)
    context_counts = pairs.context_totals(pairs.customers, totals.counts)[pairs.context]
    for sample, (local_tables, shared_tables) in enumerate(
        zip(totals.seating, totals.tables, strict=True)
    ):
        pair_tables = pairs.pair_totals(local_tables, shared_tables)
        context_tables = pairs.context_totals(local_tables, shared_tables)[
            pairs.context
        ]
        parent_probs = totals.word_probabilities(pairs, sampler.parent, sample)[
            pairs.word
        ]
        yield sampler.contexts.predict(
            pair_counts, pair_tables, context_counts, context_tables, parent_probs
        )
