import re
from collections import Counter

from keelwatch.llm.quality import assess_quality, filter_by_quality
from keelwatch.llm.queries import document_quality
from tests.llm.samples import by_id, make_documents_df, generate_text, stored


def compute_reference_metrics(text: str) -> list:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * num_repeat_words > len(words)
    return [
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeat_words,
        base_failed,
    ]


def test_quality_metrics_match_reference(spark, corpus):
    actual = by_id(document_quality(spark, corpus))
    expected = {
        doc_id: compute_reference_metrics(text or "")
        for doc_id, text in stored(corpus).items()
    }
    assert {
        doc_id: list(row.values())[:6] for doc_id, row in actual.items()
    } == expected
    assert not any(row["kept"] and row["base_failed"] for row in actual.values())


def test_filter_decisions_match_quality_labels(spark, tables):
    actual = by_id(document_quality(spark, tables))
    labels = stored(tables, "labels", value="quality")
    assert all(
        actual[doc_id]["kept"] or actual[doc_id]["base_failed"]
        for doc_id, is_good in labels.items()
        if is_good
    )
    low_quality_kept = [
        actual[doc_id]["kept"] for doc_id, is_good in labels.items() if not is_good
    ]
    assert sum(low_quality_kept) < 0.1 * len(low_quality_kept)


def test_filters_lines_first_and_drops_document_only_if_too_much_is_removed(spark):
    low_quality_lines = [
        "Home | News | Shop",
        "We use cookies.",
        "a### b$$$ c***.",
        "BUY!! NOW!!",
        "a line without an end",
    ]
    long_text = generate_text(1, 100)
    short_text = generate_text(2, 12)
    actual = by_id(
        assess_quality(
            make_documents_df(
                spark,
                [
                    "\n".join([*low_quality_lines, "", body])
                    for body in (long_text, short_text)
                ],
            )
        )
    )
    assert [(row["clean_text"], row["kept"]) for row in actual.values()] == [
        (f"\n{long_text}", True),
        (f"\n{short_text}", False),
    ]
    assert [count for _, count in actual[1]["removed_lines"]] == [1] * 5 and not actual[
        1
    ]["base_failed"]
    assert actual[1]["lost_share"] == len("".join(low_quality_lines)) / len(
        "".join([*low_quality_lines, short_text])
    )


def test_repetition_ratio_above_20_percent_fails(spark):
    texts = [
        f"a b c d e {generate_text(3, num_filler_words)} a b c d e"
        for num_filler_words in (40, 39)
    ]
    actual = by_id(assess_quality(make_documents_df(spark, texts)))
    assert [(row["n_repeat_words"], row["base_failed"]) for row in actual.values()] == [
        (10, False),
        (10, True),
    ]


def test_filter_preserves_duplicate_rows_and_conflicting_columns(spark):
    text = generate_text(4, 50)
    docs_df = make_documents_df(
        spark,
        [f"Menu\n{text}"] * 2 + [None],
        [None, None, 1],
        kept=["own"] * 3,
        n_chars=[0, None, 0],
    )
    assert (
        list(map(tuple, filter_by_quality(docs_df).collect()))
        == [(None, text, "own", len(text))] * 2
    )
