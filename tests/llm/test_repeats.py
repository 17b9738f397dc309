import random
import re
from hashlib import sha256
from itertools import compress

import pyarrow as pa
import pytest

from keelwatch.llm import repeats, routes
from keelwatch.llm.queries import repeated_passages
from keelwatch.llm.repeats import remove_repeats
from tests.llm.samples import by_id, make_documents_df, generate_text, stored


def reference_remove_repeats(texts: dict, window_size: int = 50) -> dict:
    seen_windows, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, keep_mask = [
            data[offset : offset + window_size]
            for offset in range(len(data) - window_size + 1)
        ], bytearray([1]) * len(data)
        for offset, window in enumerate(windows):
            if window in seen_windows:
                keep_mask[offset : offset + window_size] = bytes(window_size)
        seen_windows.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\0+", keep_mask)
        ]
        results[doc_id] = {
            "n_bytes": len(data),
            "spans": spans,
            "kept": bytes(compress(data, keep_mask)),
        }
    return results


def test_matches_reference_on_sample_corpus(spark, corpus):
    actual = by_id(repeated_passages(spark, corpus))
    for doc_id, expected in reference_remove_repeats(stored(corpus)).items():
        num_bytes, spans, kept_bytes = expected.values()
        assert list(actual.pop(doc_id).values()) == [
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        ]
    assert not actual


@pytest.mark.parametrize("window", [1, 7, 13, 20, 50])
def test_matches_reference_on_random_texts_with_small_alphabet(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("a\0é", [window * 2, 1, 1], k=rng.randint(0, 300)))
        for _ in range(150)
    ]
    doc_ids = rng.sample(range(-500, 500), len(texts))
    actual = by_id(
        remove_repeats(make_documents_df(spark, texts, doc_ids), window=window)
    )
    assert actual == reference_remove_repeats(
        dict(zip(doc_ids, texts, strict=True)), window
    )


@pytest.mark.usefixtures("strained")
def test_skewed_minimizers_and_oversized_buckets_do_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr(routes, "SAMPLED_BYTES", 1)
    for name in ("WINDOWS_AT_ONCE", "SUFFIXES_AT_ONCE", "GATHERED_BYTES"):
        monkeypatch.setattr(repeats, name, 3_000)
    texts = [
        f"{generate_text(seed % 300, 12, 9)} {generate_text(1, 40)} {generate_text(seed, 12, 9)}"
        for seed in range(500)
    ]
    texts += ["ab" * 20_000, "x" + "ab" * 30_000]
    actual = by_id(remove_repeats(make_documents_df(spark, texts), bucket_bytes=8_000))
    assert actual == reference_remove_repeats(dict(enumerate(texts)))


def test_highly_compressible_texts_are_decompressed_in_small_batches():
    texts = [b"ab" * 300_000] * 20
    input_batch = pa.record_batch({"text": texts, "n_bytes": list(map(len, texts))})
    compressed = pa.concat_batches(list(repeats._compress_texts([input_batch])))
    decompressed = [
        batch["text"].to_pylist() for batch in repeats._decompress_texts([compressed])
    ]
    assert sum(decompressed, []) == texts and max(map(len, decompressed)) == 2


def test_repeat_requires_full_window_match_in_one_earlier_document(spark):
    text = generate_text(1, 30)[:100]
    texts = [
        text[:30],
        text[30:60],
        text[:60] + text[:60],
        text[11:60],
        text[10:61],
        "a",
        "b",
        text,
    ]
    docs_df = make_documents_df(
        spark, texts, [1, 2, 3, 4, 5, 6, 6, None], spans=[0] * 8
    )
    deduplicated_texts = {
        doc_id: row["kept"].decode()
        for doc_id, row in by_id(remove_repeats(docs_df)).items()
    }
    assert deduplicated_texts == {
        1: texts[0],
        2: texts[1],
        3: texts[2],
        4: texts[3],
        5: text[60],
        6: "b",
    }
