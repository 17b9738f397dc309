"""Report queries that run each operator on a full corpus table, replacing large outputs with digests."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.llm.bpe import Vocabulary, encode_and_decode
from keelwatch.llm.chat import format_conversations
from keelwatch.llm.corpus import read_corpus_table, text_or_empty
from keelwatch.llm.decontamination import find_contamination
from keelwatch.llm.language_model import score_documents
from keelwatch.llm.near_duplicates import cluster_near_duplicates
from keelwatch.llm.pii import find_personal_data, train_span_classifier
from keelwatch.llm.pii_labelers import KINDS, extract_candidates
from keelwatch.llm.quality import assess_quality
from keelwatch.llm.records import read_index, read_records, write_records
from keelwatch.llm.repeats import remove_repeats
from keelwatch.llm.url_filter import ALLOW, BLOCK, SPAM_RULES, UrlRule, classify_urls
from keelwatch.operators.scratch import checkpoint, new_scratch_path

SITE_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
FOLDS, HELD_OUT_FOLD = 7, 2


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count email addresses, IP addresses, card numbers and phone numbers per document, and list all PII spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = _read_documents(spark, folder)
    certain_kinds = [kind.name for kind in KINDS if kind.certain]
    # Candidate extraction dominates the cost, so checkpoint it for reuse in training and inference.
    candidates = checkpoint(
        docs.select("doc_id", extract_candidates(text_or_empty()).alias("candidates"))
    )
    classifier = train_span_classifier(candidates, candidates_in="candidates")
    return find_personal_data(
        candidates, classifier, candidates_in="candidates"
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        F.sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by the site `rule` that matches its URL, falling back to a matching spam `wildcard`."""
    classified = classify_urls(
        read_corpus_table(spark, folder, "pages").select("page_id", "url"),
        SITE_RULES + SPAM_RULES,
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    rule = F.col("rule")
    return classified.withColumns(
        {"rule": F.when(is_site_rule, rule), "wildcard": F.when(~is_site_rule, rule)}
    ).drop("url")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and flag documents with at least 5% overlap."""
    contamination = find_contamination(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document the id of its cluster of exact and near duplicates."""
    return cluster_near_duplicates(_read_documents(spark, folder))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation in reply order, with quoted text removed."""
    return format_conversations(read_corpus_table(spark, folder, "conversations"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating 50-byte substrings against earlier documents."""
    return remove_repeats(_read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document with the byte-level vocabulary and decode it again."""
    return encode_and_decode(
        _read_documents(spark, folder), load_byte_vocabulary(tokenizers)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, removed line counts and keep flag."""
    assessed = assess_quality(_read_documents(spark, folder))
    return assessed.drop("text", "clean_text").withColumn(
        "removed_lines", F.to_json("removed_lines")
    )


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a language model trained on six of the seven folds."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    )
    scores = score_documents(_read_documents(spark, folder), ~is_held_out)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def token_records(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as token records to `target` or a scratch folder, then read them back and summarize them."""
    target = target or new_scratch_path(spark, "records")
    tokenizer_path = _get_tokenizer_path(tokenizers, WORD_TOKENIZER)
    write_records(
        _read_documents(spark, folder),
        tokenizer_path,
        target,
        end_id=END_ID,
        by_word=True,
    )
    return read_records(read_index(spark, target), target, packed=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


REPORTS = (
    document_quality,
    url_verdicts,
    near_copies,
    repeated_passages,
    benchmark_overlap,
    personal_data,
    document_perplexity,
    chat_transcripts,
    bpe_round_trip,
    token_records,
)


def load_byte_vocabulary(tokenizers: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from the `tokenizers` folder, which defaults to `$TOKENIZER_DIR`."""
    return Vocabulary.from_file(_get_tokenizer_path(tokenizers, BYTE_RANKS))


def _get_tokenizer_path(tokenizers: str | None, filename: str) -> Path:
    return Path(tokenizers or os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")
