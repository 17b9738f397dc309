import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelwatch.llm import routes, seating
from keelwatch.llm.language_model import SamplerConfig, score_documents
from keelwatch.llm.queries import document_perplexity
from keelwatch.llm.seating import PitmanYor
from tests.llm.samples import by_id, make_documents_df, stored


def assert_unigram_metrics(actual: dict, texts: dict, is_training) -> None:
    tokens_by_doc = {
        doc_id: [*(text or "").encode().lower().split(), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    assert actual.keys() == texts.keys()
    for doc_id, tokens in tokens_by_doc.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected = [
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(base_score, rel=1e-9),
        ]
        assert [
            actual[doc_id][name]
            for name in ("n_tokens", "n_known", "train_tokens", "base_score")
        ] == expected


def generate_markov_texts(count: int) -> list[str]:
    """Generate texts with about one bit of entropy per word: each has two equally likely successors, one being "the"."""
    rng, texts = random.Random(1), []
    for _ in range(count):
        words = [0]
        while len(words) < 60:
            words.append(rng.choice([0, words[-1] % 20 + 1]))
        texts.append(" ".join(f"w{word}" if word else "the" for word in words))
    return texts


def test_holdout_split_and_scores_on_sample_corpus(spark, corpus):
    actual = by_id(document_perplexity(spark, corpus))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, row in actual.items()
    )
    assert_unigram_metrics(
        actual, stored(corpus), lambda doc_id: not actual[doc_id]["held_out"]
    )
    assert all(-math.inf < row["score"] < 0 for row in actual.values())


def test_score_matches_closed_form_when_seating_is_deterministic(spark):
    sampler = SamplerConfig(contexts=PitmanYor(0.5, 1), parent=PitmanYor(0.25, 2))
    actual = by_id(
        score_documents(
            make_documents_df(spark, ["a b", "A c", None]),
            F.col("doc_id") == 0,
            sampler=sampler,
        )
    )
    p_unknown = (2 + 0.25 * 3) / 4 / (2 + 3)
    p_known = p_unknown + (1 - 0.25) / (2 + 3)
    p_seen_bigram = (1 - 0.5 + 1.5 * p_known) / 2
    backoff = 1.5 / 2
    expected = {
        0: p_seen_bigram**3,
        1: p_seen_bigram * backoff * p_unknown * p_known,
        2: backoff * p_known,
    }
    assert {
        doc_id: 10 ** row["score"] for doc_id, row in actual.items()
    } == pytest.approx(expected)


@pytest.mark.usefixtures("strained")
def test_held_out_scores_are_stable_when_hot_contexts_and_bigrams_are_sharded(
    spark, monkeypatch
):
    texts = generate_markov_texts(600)
    docs = make_documents_df(spark, texts)
    is_training = F.col("doc_id") >= 100
    baseline = by_id(score_documents(docs, is_training))
    monkeypatch.setattr(routes, "SAMPLED_BYTES", 1)
    sharded = by_id(score_documents(docs, is_training, bucket_tokens=3_000))
    for actual in (baseline, sharded):
        assert_unigram_metrics(
            actual, dict(enumerate(texts)), lambda doc_id: doc_id >= 100
        )
        assert all(1.9 < actual[doc_id]["perplexity"] < 2.6 for doc_id in range(100))
        assert all(
            actual[doc_id]["score"] > actual[doc_id]["base_score"]
            for doc_id in range(100)
        )
    assert [sharded[doc_id]["score"] for doc_id in baseline] == pytest.approx(
        [row["score"] for row in baseline.values()], rel=0.03
    )


def test_scores_are_independent_of_partitioning(spark):
    docs = make_documents_df(spark, generate_markov_texts(100))
    first, second = (
        by_id(score_documents(docs.repartition(num_partitions), F.lit(True)))
        for num_partitions in (1, 5)
    )
    assert all(
        second[doc_id] == pytest.approx(row, rel=1e-12) for doc_id, row in first.items()
    )


def test_handles_duplicate_ids_nulls_and_empty_training_set(spark):
    docs = make_documents_df(
        spark,
        ["a", "a b", "c", None],
        [1, 1, None, 2],
        trains=[True] * 4,
        score=[0] * 4,
    )
    actual = by_id(score_documents(docs, F.lit(None).cast("boolean")))
    assert {doc_id: list(row.values()) for doc_id, row in actual.items()} == {
        1: [3, 0, 0, 0, 0, 1],
        2: [1, 0, 0, 0, 0, 1],
    }


def test_blocked_sampler_matches_sequential_gibbs_sampler():
    process = PitmanYor(0.7, 1.5)
    customers = np.array([1, 2, 6, 15])
    parent_probs = np.array([0.1, 0.3, 0.05, 0.5])
    rng = random.Random(1)
    tables = [[size] for size in customers.tolist()]
    gibbs_counts = []
    for _ in range(150_000):
        (dish,) = rng.choices(range(4), customers.tolist())
        table_sizes = tables[dish]
        table_sizes[rng.choices(range(len(table_sizes)), table_sizes)[0]] -= 1
        table_sizes[:] = filter(None, table_sizes)
        weights = [
            *(size - 0.7 for size in table_sizes),
            (1.5 + 0.7 * sum(map(len, tables))) * parent_probs[dish],
        ]
        table_sizes.append(0)
        table_sizes[rng.choices(range(len(table_sizes)), weights)[0]] += 1
        table_sizes[:] = filter(None, table_sizes)
        gibbs_counts.append(list(map(len, tables)))

    num_chains = 5_000
    np_rng = np.random.default_rng(1)
    table_counts = np.ones((num_chains, 4), int)
    for _ in range(20):
        new_table_weights = np.outer(
            process.draw_openness(table_counts.sum(axis=1), np_rng), parent_probs
        )
        table_counts = process.draw_tables(
            np.tile(customers, num_chains), new_table_weights.ravel(), np_rng
        ).reshape(num_chains, 4)
    assert table_counts.mean(axis=0) == pytest.approx(
        np.mean(gibbs_counts, axis=0), rel=0.05
    )


@pytest.mark.parametrize("appeal", [0.01, 3, 80, 5_000])
def test_saddle_point_approximation_matches_tabulated_weights(monkeypatch, appeal):
    def sample_table_counts() -> np.ndarray:
        return PitmanYor(0.8, 1).draw_tables(
            np.full(4_000, 512), np.full(4_000, appeal), np.random.default_rng(1)
        )

    tabulated_samples = sample_table_counts()
    monkeypatch.setattr(seating, "LISTED_CUSTOMERS", 256)
    assert sample_table_counts().mean() == pytest.approx(
        tabulated_samples.mean(), rel=0.03
    )
    assert sample_table_counts().std() == pytest.approx(
        tabulated_samples.std(), rel=0.1, abs=0.05
    )
