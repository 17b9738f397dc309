import pytest

import corpus_pipeline
from keelwatch.llm.__main__ import main
from keelwatch.llm.queries import REPORTS
from tests.llm.samples import (
    by_id,
    make_documents_df,
    apply_random_edits,
    generate_text,
    stored,
)


@pytest.mark.parametrize("query", [*REPORTS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_transforms_documents_and_preserves_extra_columns(
    spark, corpus, tmp_path
):
    benchmark_text = max(stored(corpus, "benchmark", "item_id").values(), key=len)
    rows = [
        (1, f"Home | News | Shop\n{generate_text(1, 200)}"),
        (2, apply_random_edits(generate_text(1, 200), 0, 1)),
        (3, f"{generate_text(3, 100)} {benchmark_text}"),
        # The email address is fake.
        (4, f"{generate_text(4, 50)} Mail someone@example.org today."),
        *[(5, generate_text(5, 50))] * 2,
        (6, None),
        (7, ""),
        (8, "BUY!! " * 50),
        (None, generate_text(9, 50)),
        (10, generate_text(10, 100_000)),
    ]
    doc_ids, texts = map(list, zip(*rows, strict=True))
    conflicting_columns = {
        name: ["own", None, *["own"] * 9]
        for name in ("kept", "class_id", "contaminated", "spans", "count")
    }
    docs_df, ids_per_stage = (
        make_documents_df(
            spark, texts, doc_ids, n_chars=[None, *[0] * 10], **conflicting_columns
        ),
        [],
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, corpus).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_per_stage.append(
            sorted(row.doc_id or 0 for row in docs_df.select("doc_id").collect())
        )
    assert ids_per_stage == [
        [0, 1, 2, 3, 4, 5, 5, 10],
        [1, 3, 4, 5, 10],
        *[[1, 4, 5, 10]] * 3,
    ]
    actual = by_id(docs_df)
    assert actual[1]["text"] == generate_text(1, 200) and actual[4]["text"].endswith(
        "Mail <EMAIL> today."
    )
    assert all(
        row["is_lossless"] and row["n_chars"] == len(row["text"])
        for row in actual.values()
    )
    assert {row[name] for row in actual.values() for name in conflicting_columns} == {
        "own"
    }


def test_pipeline_retains_most_of_sample_corpus(spark, corpus):
    rows = (
        corpus_pipeline.run(spark, corpus)
        .select("text", "n_tokens", "is_lossless")
        .collect()
    )
    assert 0.6 * len(stored(corpus)) < len(rows) == len({row.text for row in rows})
    assert all(row.is_lossless and row.n_tokens >= 10 for row in rows)


def test_report_runs_from_cli(spark, corpus, tmp_path):
    main(
        [
            "token_records",
            "--source",
            corpus,
            "--target",
            f"{tmp_path}/records",
            "--output",
            f"{tmp_path}/report",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == len(stored(corpus))
    assert list(tmp_path.glob("records/shard-*.records"))
