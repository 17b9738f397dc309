import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from keelwatch.llm.decontamination import drop_contaminated, find_contamination
from keelwatch.llm.queries import benchmark_overlap
from tests.llm.samples import by_id, make_documents_df, generate_text, stored

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(texts: dict, items: list[tuple]) -> dict:
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            items_by_ngram[words[start : start + 13]].add(item_id)
    results = {}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, items_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := words[start : start + size]) in items_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= items_by_ngram[ngram]
        results[doc_id] = len(words), len(hit_positions), sorted(item_ids - {None})
    return results


def test_overlap_matches_brute_force_on_sample_corpus(spark, corpus):
    actual = by_id(benchmark_overlap(spark, corpus))
    items = list(stored(corpus, "benchmark", "item_id").items())
    assert any(row["contaminated"] for row in actual.values())
    for doc_id, (num_words, num_hit, item_ids) in brute_force_contamination(
        stored(corpus), items
    ).items():
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        assert list(actual.pop(doc_id).values()) == [
            num_words,
            num_hit,
            len(item_ids),
            digest,
            num_hit > 0 and 20 * num_hit >= num_words,
        ]
    assert not actual


@pytest.mark.usefixtures("strained")
def test_varied_item_lengths_match_brute_force_on_tiny_vocabulary(spark):
    rng = random.Random(5)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "\n_"])
            for _ in range(num_words)
        )

    items = [(item_id, make_text(item_id // 2)) for item_id in range(44)] * 2 + [
        (None, "zz"),
        (90, None),
        (91, "..."),
        (3, "yy xx"),
    ]
    texts = [
        *(make_text(rng.randint(0, 150)) for _ in range(150)),
        "zz yy",
        "xx",
        "YY-xx",
        items[43][1],
    ]
    actual = by_id(
        find_contamination(
            make_documents_df(spark, texts), spark.createDataFrame(items, ITEMS_SCHEMA)
        )
    )
    expected = brute_force_contamination(dict(enumerate(texts)), items)
    assert {
        doc_id: (row["n_words"], row["n_hit"], row["item_ids"])
        for doc_id, row in actual.items()
    } == expected


def test_drops_documents_at_five_percent_overlap_and_leaves_others_unchanged(spark):
    item = " ".join(f"item{index}" for index in range(13))
    texts = [
        f"{generate_text(1, 247)} {item}",
        f"{item} {generate_text(2, 248)}",
        item[:-2],
        None,
        None,
        "no id",
    ]
    docs = make_documents_df(
        spark,
        texts,
        [1, 2, 3, 4, 4, None],
        contaminated=["own"] * 6,
        shingle=[None, 1, 2, 3, 3, 4],
    )
    clean_docs = drop_contaminated(
        docs, spark.createDataFrame([(1, item)], ITEMS_SCHEMA)
    )
    assert sorted(clean_docs.collect()) == docs.collect()[1:4]


def test_empty_benchmark_produces_no_hits(spark):
    actual = by_id(
        find_contamination(
            make_documents_df(spark, ["a b"]), spark.createDataFrame([], ITEMS_SCHEMA)
        )
    )
    assert actual == {
        0: {"n_words": 2, "n_hit": 0, "hits": [], "item_ids": [], "contaminated": False}
    }
