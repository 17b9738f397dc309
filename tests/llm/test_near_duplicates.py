import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from keelwatch.llm import near_duplicates
from keelwatch.llm.bag_minhash import Bags
from keelwatch.llm.components import connected_components
from keelwatch.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from keelwatch.llm.queries import near_copies
from tests.llm.samples import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    stored,
)


def brute_force_clusters(texts: dict) -> dict:
    tokenized = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for doc_id, words in tokenized.items()
    }
    sizes, clusters = {doc_id: counts.total() for doc_id, counts in shingles.items()}, {
        doc_id: doc_id for doc_id in texts
    }
    for smaller, larger in combinations(sorted(texts, key=sizes.get), 2):
        if (
            clusters[smaller] != clusters[larger]
            and 5 * sizes[smaller] >= 4 * sizes[larger]
        ):
            if 9 * (shingles[smaller] & shingles[larger]).total() >= 4 * (
                sizes[smaller] + sizes[larger]
            ):
                root_id, merged_id = sorted([clusters[smaller], clusters[larger]])
                clusters = {
                    doc_id: root_id if cluster_id == merged_id else cluster_id
                    for doc_id, cluster_id in clusters.items()
                }
    return clusters


@pytest.mark.parametrize(
    ("weights", "others"),
    [
        ([1], [3]),
        ([1, 1, 0], [0, 1, 1]),
        ([5, 9, 2], [6, 7, 2]),
        ([1000, 3], [700, 40]),
        ([1] * 300, [1, 2, 0] * 100),
    ],
)
def test_minhash_estimates_weighted_jaccard_similarity(weights, others):
    similarity = np.minimum(weights, others).sum() / np.maximum(weights, others).sum()
    num_trials = 400
    num_hashes = 128

    def compute_signatures(counts: list[int]) -> np.ndarray:
        texts = [
            "".join(f"{trial}:{word} " * count for word, count in enumerate(counts))
            for trial in range(num_trials)
        ]
        return Bags.of(pa.array(texts), 1).signatures(num_hashes)

    estimates = (compute_signatures(weights) == compute_signatures(others)).mean(axis=1)
    variance = similarity * (1 - similarity) / num_hashes
    assert estimates.mean() == pytest.approx(
        similarity, abs=4 * (variance / num_trials) ** 0.5
    )
    assert estimates.var() == pytest.approx(variance, rel=0.3)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        generate_text(seed, num_words) for seed, num_words in enumerate([1, 7, 3000])
    ] + [""]
    unbatched_signatures = [
        Bags.of(pa.array([text]), 5).signatures(128)[0] for text in texts
    ]
    assert (Bags.of(pa.array(texts), 5).signatures(128) == unbatched_signatures).all()


def test_clusters_match_brute_force_on_sample_corpus(spark, corpus):
    assert dict(near_copies(spark, corpus).collect()) == brute_force_clusters(
        stored(corpus)
    )


@pytest.mark.usefixtures("strained")
def test_clustering_handles_chains_borderline_groups_and_shared_passages(spark):
    edit_chain = [generate_text(1, 150)]
    for seed in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 2))
    borderline_texts = [
        apply_random_edits(generate_text(2, 150), seed, 1 + seed % 4)
        for seed in range(100, 220)
    ]
    overlapping_texts = [
        f"{generate_text(3, 100)} {generate_text(seed % 30 + 10, 16)} {generate_text(seed, seed % 14)}"
        for seed in range(100, 190)
    ]
    repetitive_texts = ["a b c d e f " * count for count in (10, 12, 20, 40)]
    texts = edit_chain + borderline_texts + overlapping_texts + repetitive_texts
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert 20 < len(set(expected.values())) < 150
    assert (
        dict(cluster_near_duplicates(make_documents_df(spark, texts)).collect())
        == expected
    )


def test_comparison_count_scales_linearly_with_group_size(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_verify(pairs_df, *args),
    )
    near_duplicate_texts = [
        apply_random_edits(generate_text(1, 200), seed, 1) for seed in range(1_000)
    ]
    overlapping_texts = [
        f"{generate_text(2, 100)} {generate_text(seed, 30)}"
        for seed in range(10, 1_010)
    ]
    clusters = dict(
        cluster_near_duplicates(
            make_documents_df(spark, near_duplicate_texts + overlapping_texts)
        ).collect()
    )
    assert clusters == {doc_id: doc_id * (doc_id >= 1_000) for doc_id in range(2_000)}
    assert sum(pair_counts) < 5 * len(clusters)


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    words = generate_text(1, 54).split()
    texts = [
        " ".join(words),
        " ".join(words[:44]).upper(),
        " ".join(words[11:]),
        None,
        "",
        "x",
        "x",
        "no id",
    ]
    docs_df = make_documents_df(
        spark, texts, [1, 2, 3, 4, 5, 6, 6, None], class_id=["own"] * 8, node=[0] * 8
    )
    assert sorted(drop_near_duplicates(docs_df).collect()) == [
        docs_df.collect()[i] for i in (0, 2, 3, 5)
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, node) for node in range(200, 300)),
        (7, 7),
        (500, 200),
    ]
    components = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, other long")
        ).collect()
    )
    assert components == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 500], 200
    )
