"""Corpus pipeline from raw documents to token ids: clean, deduplicate, decontaminate, redact and tokenize.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns and update `n_chars` whenever the text changes.

The first stage drops null, empty and very short texts. The second drops rows without a `doc_id` and keeps one row
per id. Nulls in other columns and extra columns of any name pass through unchanged, unless the last stage adds a
column with the same name. Texts are never truncated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.llm.bpe import encode_and_decode
from keelwatch.llm.corpus import read_corpus_table, text_or_empty
from keelwatch.llm.decontamination import drop_contaminated
from keelwatch.llm.near_duplicates import drop_near_duplicates
from keelwatch.llm.pii import redact_personal_data, train_span_classifier
from keelwatch.llm.quality import filter_by_quality
from keelwatch.llm.queries import load_byte_vocabulary
from keelwatch.operators.scratch import new_scratch_path


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that fail the quality rules, including null and empty ones."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, using a classifier trained on the input documents."""
    return redact_personal_data(docs, train_span_classifier(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `is_lossless` (whether the ids decode back to the original text)."""
    is_lossless = F.col("decoded") == text_or_empty().cast("binary")
    metric_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "is_lossless": is_lossless,
    }
    return (
        encode_and_decode(docs, load_byte_vocabulary())
        .withColumns(metric_columns)
        .drop("decoded")
    )


STAGES = [
    ("quality", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
