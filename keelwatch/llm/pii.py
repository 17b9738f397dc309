"""Detect and redact PII with a weakly supervised span classifier that needs no labeled data.

Pattern, gazetteer and context labelers vote on every candidate in the corpus. Expectation-maximisation estimates
each labeler's accuracy from their agreement, which turns the votes into probabilistic labels for training a
logistic classifier. The classifier also uses a span's kind, shape and preceding word. A second set of weights is
trained with the vote features masked, to classify spans on which every labeler abstains.

Texts are processed only with native Spark expressions and are never shuffled: one scan counts the vote patterns,
and another applies the classifier. Persisting the output of `extract_candidates` and passing it to both steps
reduces this to one scan.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.columns import extract_spans, let, prefix_scan
from keelwatch.llm.corpus import text_or_empty, with_fields, with_text
from keelwatch.llm.pii_labelers import KINDS, LABELERS, extract_candidates
from keelwatch.llm.weak_supervision import (
    estimate_accuracies,
    fit_logistic,
    compute_posteriors,
)
from keelwatch.operators.scratch import checkpoint

SHAPE_PATTERNS = (r"^.{20}", r"\d", r"\p{Lu}", r"\p{Ll}", "-", " ")
WORD_BUCKETS = 256

# Feature layout: two per labeler, then one per kind, per shape and per hash bucket of the preceding word.
KIND_FEATURE_OFFSET = 2 * len(LABELERS)
SHAPE_FEATURE_OFFSET = KIND_FEATURE_OFFSET + len(KINDS)
WORD_FEATURE_OFFSET = SHAPE_FEATURE_OFFSET + len(SHAPE_PATTERNS)
NUM_FEATURES = WORD_FEATURE_OFFSET + WORD_BUCKETS

# Votes get a weaker L2 penalty so that they outweigh other features that explain the same spans. Otherwise a corpus
# in which most capitalised words aren't names would train the classifier to ignore the few that are.
VOTE_RIDGE, FEATURE_RIDGE = 0.005, 1.0


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies and logistic regression weights for candidates with and without votes."""

    accuracies: dict[str, float]
    weights: tuple[float, ...]
    unvoted_weights: tuple[float, ...]

    def probability(self, candidate: Column) -> Column:
        def to_array_literal(weights: tuple[float, ...]) -> Column:
            return F.expr(f"array({', '.join(f'{weight!r}D' for weight in weights)})")

        def compute_logit(votes: Column) -> Column:
            weights = F.when(
                _has_votes(votes), to_array_literal(self.weights)
            ).otherwise(to_array_literal(self.unvoted_weights))
            return F.aggregate(
                _feature_indices(candidate, votes),
                F.lit(0.0),
                lambda acc, index: acc + weights[index],
            )

        return 1 / (1 + F.exp(-let(_labeler_votes(candidate), compute_logit)))


def train_span_classifier(
    docs: DataFrame, *, max_patterns: int = 20_000, candidates_in: str | None = None
) -> SpanClassifier:
    """Train a span classifier on the `text` column. With no candidates, it reduces to a majority vote.

    Labeler accuracies are estimated from all candidates, since the number of distinct vote vectors is bounded by
    the labelers rather than by corpus size. The classifier is fitted on the `max_patterns` most frequent feature
    combinations, weighted by count. If `candidates_in` names a column of precomputed `extract_candidates` output,
    `text` is not read.
    """
    candidate = F.col("candidate")
    patterns = checkpoint(
        docs.select(F.explode(_resolve_candidates(candidates_in)).alias("candidate"))
        .withColumn("ballot", _labeler_votes(candidate))
        .groupBy(
            "ballot", _feature_indices(candidate, F.col("ballot")).alias("features")
        )
        .count()
        .filter(_has_votes(F.col("ballot")))
    )

    def to_arrays(rows: list) -> tuple[np.ndarray, np.ndarray]:
        vote_matrix = np.reshape([row["ballot"] for row in rows], (-1, len(LABELERS)))
        return vote_matrix, np.array([row["count"] for row in rows])

    vote_counts = (
        patterns.groupBy("ballot").agg(F.sum("count").alias("count")).collect()
    )
    accuracies = estimate_accuracies(*to_arrays(sorted(vote_counts)))
    top_patterns = patterns.orderBy(F.desc("count"), "features").take(max_patterns)
    vote_matrix, counts = to_arrays(top_patterns)
    features, targets = np.zeros((len(top_patterns), NUM_FEATURES)), compute_posteriors(
        vote_matrix, accuracies
    )
    for row, pattern in zip(features, top_patterns, strict=True):
        row[pattern["features"]] = 1
    is_vote = np.arange(NUM_FEATURES) < KIND_FEATURE_OFFSET
    ridge = np.where(is_vote, VOTE_RIDGE, FEATURE_RIDGE)
    unvoted_weights = fit_logistic(features * ~is_vote, targets, counts, ridge)

    # Add one synthetic example per single vote, so labelers that always abstain on this corpus still get a weight.
    single_votes = np.kron(np.eye(len(LABELERS)), [[-1], [1]])
    features = np.vstack([features, np.eye(KIND_FEATURE_OFFSET, NUM_FEATURES)])
    targets, counts = np.append(
        targets, compute_posteriors(single_votes, accuracies)
    ), np.append(counts, np.ones(KIND_FEATURE_OFFSET))
    weights = (
        tuple(fitted.tolist())
        for fitted in (fit_logistic(features, targets, counts, ridge), unvoted_weights)
    )
    return SpanClassifier(
        dict(zip(LABELERS, accuracies.tolist(), strict=True)), *weights
    )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    *,
    threshold: float = 0.5,
    candidates_in: str | None = None,
) -> DataFrame:
    """Add or replace `spans`: the `kind`, `start` and `end` (code points, end exclusive) of each PII span in `text`.

    Valid email addresses, IP addresses, card numbers and international phone numbers are always reported. Other
    kinds are reported if their predicted probability exceeds `threshold`. Spans are ordered by kind as in `KINDS`,
    then by start, and spans of different kinds may overlap. A null or empty text has no spans.

    Rows are processed independently, so duplicates are preserved and other columns may have any type. Texts are
    never truncated, and empty input gives empty output. If `candidates_in` names a column of precomputed
    `extract_candidates` output, `text` is not read.
    """
    return with_fields(
        docs,
        F.struct(
            _classify_spans(
                _resolve_candidates(candidates_in), classifier, threshold
            ).alias("spans")
        ),
    )


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier, *, threshold: float = 0.5
) -> DataFrame:
    """Replace each span that `find_personal_data` detects with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged and take the kind of the first. A null text stays null.
    """
    text = F.col("text").cast("string")

    def redact(spans: Column, running_max_ends: Column) -> Column:
        def build_gap(start: Column, index: Column) -> Column:
            next_span = F.get(spans, index)
            end = F.greatest(start, F.coalesce(next_span["start"], F.length(text)))
            label = F.when(
                next_span["start"] >= start,
                F.format_string("<%s>", F.upper(next_span["kind"])),
            )
            return F.struct(
                start.alias("start"), end.alias("end"), label.alias("label")
            )

        def render_gaps(gaps: Column) -> Column:
            return F.zip_with(
                extract_spans(text, gaps),
                gaps["label"],
                lambda gap_text, label: F.concat_ws("", gap_text, label),
            )

        return F.array_join(
            let(F.transform(running_max_ends, build_gap), render_gaps), ""
        )

    def redact_if_needed(spans: Column) -> Column:
        redacted = let(
            prefix_scan(spans["end"], F.greatest),
            lambda running_max_ends: redact(spans, running_max_ends),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    def to_sortable_span(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    sorted_spans = F.sort_array(
        F.transform(
            _classify_spans(extract_candidates(text_or_empty()), classifier, threshold),
            to_sortable_span,
        )
    )
    return with_text(docs, let(sorted_spans, redact_if_needed))


def _resolve_candidates(column: str | None) -> Column:
    return F.col(column) if column else extract_candidates(text_or_empty())


def _classify_spans(
    candidates: Column, classifier: SpanClassifier, threshold: float
) -> Column:
    def is_pii(candidate: Column) -> Column:
        is_rule_based = candidate["kind"].isin(
            [kind.name for kind in KINDS if kind.certain]
        )
        return F.when(is_rule_based, candidate["is_valid"]).otherwise(
            classifier.probability(candidate) > threshold
        )

    pii_spans = F.filter(candidates, is_pii)
    return F.transform(
        pii_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _labeler_votes(candidate: Column) -> Column:
    return F.array(
        *(
            F.coalesce(2 * labeler(candidate).cast("int") - 1, F.lit(0))
            for labeler in LABELERS.values()
        )
    )


def _has_votes(votes: Column) -> Column:
    return F.exists(votes, lambda vote: vote != 0)


def _feature_indices(candidate: Column, votes: Column) -> Column:
    """Return the indices of a candidate's active features."""
    preceding_word = F.lower(
        F.regexp_extract(candidate["before"], r"(?<!\p{L})(\p{L}++)\P{L}*+$", 1)
    )
    span_features = F.array(
        KIND_FEATURE_OFFSET
        + F.array_position(
            F.lit([kind.name for kind in KINDS]), candidate["kind"]
        ).cast("int")
        - 1,
        *(
            F.when(candidate["value"].rlike(shape), SHAPE_FEATURE_OFFSET + index)
            for index, shape in enumerate(SHAPE_PATTERNS)
        ),
        WORD_FEATURE_OFFSET
        + F.pmod(F.hash(candidate["kind"], preceding_word), F.lit(WORD_BUCKETS)),
    )
    vote_features = F.transform(
        votes,
        lambda vote, labeler_index: F.when(
            vote != 0, 2 * labeler_index + (vote > 0).cast("int")
        ),
    )
    return F.filter(
        F.concat(vote_features, span_features), lambda feature: feature.isNotNull()
    )
