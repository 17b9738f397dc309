"""Clean documents line by line, then reject those that lose too much text or are too repetitive.

A good article with a navigation menu is worth keeping once the menu is removed, while a page that is mostly menus
should be dropped. Lines are therefore filtered first, and documents are then filtered on the fraction of text removed.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.columns import let, total
from keelwatch.llm.corpus import text_or_empty, with_fields, with_text

LineRules = Mapping[str, Callable[[Column], Column]]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MENU_SEPARATORS = "|»›•·"
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[:;]\s*+$|[。！？؟।]"""
# Navigation labels, matched as whole lines, and phrases from site-wide boilerplate notices.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "log ?in",
    "sign (?:in|up)",
    "next(?: page)?",
    "previous(?: page)?",
    "back to top",
    "read more",
    "share(?: this)?",
    "skip to (?:main )?content",
    "contact us",
    "about us",
)
NOTICE_PATTERNS = (
    "all rights reserved",
    "uses? cookies",
    "cookie policy",
    "privacy policy",
    "terms of (?:use|service)",
    "enable javascript",
    "subscribe to our",
    "follow us on",
    "click here",
    "lorem ipsum",
)
# Longer lines that match a notice pattern are treated as prose, not boilerplate.
MAX_NOTICE_CHARS = 200

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20


def lacks_punctuation(line: Column) -> Column:
    return ~line.rlike(SENTENCE_END_PATTERN)


def is_shouting(line: Column) -> Column:
    return _is_dense(line, "!?", at_least=4, share=0.08)


def is_symbol_noise(line: Column) -> Column:
    return _is_dense(line, SYMBOLS, at_least=4, share=0.15)


def is_navigation(line: Column) -> Column:
    is_label = line.rlike(rf"(?i)^\W*+(?:{'|'.join(MENU_LABELS)})\W*+$")
    return _is_dense(line, MENU_SEPARATORS, at_least=2, share=0.04) | is_label


def is_boilerplate(line: Column) -> Column:
    return (F.length(line) <= MAX_NOTICE_CHARS) & line.rlike(
        rf"(?i)\b(?:{'|'.join(NOTICE_PATTERNS)})\b"
    )


LINE_RULES: LineRules = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "symbols": is_symbol_noise,
    "shouting": is_shouting,
    "unpunctuated": lacks_punctuation,
}


def assess_quality(
    docs: DataFrame, *, rules: LineRules = LINE_RULES, max_loss: float = 0.3
) -> DataFrame:
    """Add quality metrics, cleaned text and a keep flag for each `text`, overwriting columns with the same names.

    Input metrics: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier
    line) and `n_repeat_words` (words covered by repeated 5-grams). `base_failed` is true if the text has fewer than
    10 words, or if repeated 5-grams cover more than 20% of them.

    Cleaning results: `clean_text` excludes lines that fail a rule, `removed_lines` counts them by first failed
    rule, and `lost_share` is their fraction of the characters in non-blank lines. Blank lines are preserved.
    `kept` is true if `base_failed` is false and `lost_share` is at most `max_loss`.

    Null text is treated as empty and therefore fails. Rows are evaluated independently with no shuffle: duplicate
    rows are preserved, and other columns may hold anything. Text is never truncated. Empty input gives empty output.
    """
    return with_fields(docs, _build_assessment(text_or_empty(), rules, max_loss))


def filter_by_quality(
    docs: DataFrame, *, rules: LineRules = LINE_RULES, max_loss: float = 0.3
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their original columns and `text` cleaned."""
    clean_text = let(
        _build_assessment(text_or_empty(), rules, max_loss),
        lambda result: F.when(result["kept"], result["clean_text"]),
    )
    return with_text(docs, clean_text).filter(F.col("text").isNotNull())


def _build_assessment(text: Column, rules: LineRules, max_loss: float) -> Column:
    def build_result(lines: Column, metrics: Column) -> Column:
        passed_lines = F.filter(lines, lambda line: line["failed"].isNull())
        failed_lines = F.filter(lines, lambda line: line["failed"].isNotNull())
        lost_share = total(failed_lines["chars"]) / F.greatest(
            total(lines["chars"]), F.lit(1)
        )
        is_repetitive = (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
        rule_names = F.lit(list(rules)).cast("array<string>")
        removed_counts = F.transform(
            rule_names,
            lambda name: F.size(F.filter(lines, lambda line: line["failed"] == name)),
        )
        return (
            metrics.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & (lost_share <= max_loss))
            .withField("lost_share", lost_share)
            .withField("removed_lines", F.map_from_arrays(rule_names, removed_counts))
            .withField("clean_text", F.array_join(passed_lines["text"], "\n"))
        )

    checked_lines = F.transform(
        F.split(text, "\n"), lambda line: _apply_line_rules(line, rules)
    )
    return let(
        checked_lines,
        lambda lines: let(
            _compute_base_metrics(text, lines),
            lambda metrics: build_result(lines, metrics),
        ),
    )


def _apply_line_rules(line: Column, rules: LineRules) -> Column:
    failed_rule = F.coalesce(
        *(F.when(predicate(line), name) for name, predicate in rules.items()),
        F.lit(None).cast("string"),
    )
    return let(
        F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0),
        lambda words: F.struct(
            line.alias("text"),
            words.alias("words"),
            F.when(F.size(words) > 0, F.length(line)).otherwise(0).alias("chars"),
            F.when(F.size(words) > 0, failed_rule).alias("failed"),
        ),
    )


def _compute_base_metrics(text: Column, lines: Column) -> Column:
    non_blank_lines = F.filter(lines, lambda line: line["chars"] > 0)["text"]
    return let(
        F.flatten(lines["words"]),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            _count_chars(text, SYMBOLS).cast("long").alias("n_symbols"),
            (F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines)))
            .cast("long")
            .alias("n_dup_lines"),
            F.when(F.size(words) > REPEAT_WINDOW, _count_repeated_words(words))
            .otherwise(0)
            .alias("n_repeat_words"),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Each repeated n-gram contributes the words up to the start of the next one,
    capped at `REPEAT_WINDOW`, so overlaps are counted once.
    """

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_ngrams, index - 1)
            next_entry = F.get(sorted_ngrams, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: F.get(starts, index + 1) - start
        )
        return total(F.transform(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW))))

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        n_repeat_words = let(
            let(F.sort_array(indexed_ngrams), find_repeated_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_repeat_words
        ).otherwise(0)

    ngram_starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    return let(
        F.transform(
            ngram_starts,
            lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
        ),
        count_from_ngrams,
    )


def _count_chars(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{characters}]"))


def _is_dense(line: Column, characters: str, at_least: int, share: float) -> Column:
    return let(
        _count_chars(line, characters),
        lambda count: (count >= at_least) & (count >= share * F.length(line)),
    )
