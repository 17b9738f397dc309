"""PII candidate span extraction and the labeling functions that vote on the candidates."""

import operator
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.llm.columns import extract_spans, let, prefix_scan, total

CONTEXT_CHARS = 40
DIGITS = "0123456789"

# Gazetteers: common names in English, German, French and Spanish, capitalised words that aren't names, placeholder
# words, and the well-known prefixes of mail providers, card networks and access keys.
GIVEN_NAMES = (
    "Alice|Ana|Andreas|Anna|Antonio|Carlos|Carmen|Claire|Daniel|David|Elizabeth|Emily|Emma|Hans|Isabel|James|Jane|Jean|"
    "Jennifer|John|José|Juan|Julia|Klaus|Laura|Linda|Lucas|Luis|Maria|María|Marie|Mary|Michael|Paul|Peter|Pierre|"
    "Robert|Sabine|Sarah|Sophie|Susan|Thomas|William"
)
FAMILY_NAMES = (
    "Becker|Bernard|Brown|Davis|Dubois|Dupont|Fernández|Fischer|Garcia|García|González|Johnson|Jones|López|Martin|"
    "Martínez|Meyer|Miller|Moreau|Müller|Rodríguez|Schmidt|Schneider|Smith|Taylor|Wagner|Weber|Williams|Wilson"
)
NON_NAME_PREFIXES = "The|And|In|On|To|For|Dear|Hello|Hi|Ask|Call|Contact|Thanks|Mrs?|Ms|Dr|Herr|Frau|Madame|Monsieur|Señora?"
LOCATION_AND_ORG_WORDS = "Avenue|Bank|City|College|Company|County|Hospital|Inc|Institute|Road|School|Street|University"
PLACEHOLDER_WORDS = "changeme|dummy|example|placeholder|sample|your[_-]"
MAIL_PROVIDERS = "gmail|gmx|hotmail|icloud|outlook|proton|yahoo"
CARD_NETWORK_PREFIXES = "3[47]|4|5[1-5]|6011|65"
KEY_PREFIXES = "AIza|AKIA|ASIA|gh[opsu]_|sk-|sk_live_|xox[abp]-"
# Context words indicating that the following number is not PII.
NON_PII_NUMBER_CUES = "build|checksum|commit|hash|invoice|isbn|md5|order|part|revision|serial|sha\\d*|sku|tracking|version"


def passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = _extract_digits(value)
    checksum = total(F.transform(F.split(F.reverse(digits), ""), weight_digit))
    return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def has_byte_parts(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            remainder * F.when(character <= "9", 10).otherwise(100)
            + F.conv(character, 36, 10).cast("int")
        ) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def is_issued_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Kind:
    """A PII entity type whose candidates are the leftmost matches of `pattern`.

    The pattern is skipped for texts that contain none of the characters in `needs`. `cues` are context words that
    typically precede a match. If `certain` is set, `is_valid` alone decides whether a candidate is PII.
    """

    name: str
    pattern: str
    needs: str
    cues: str
    is_valid: Callable[[Column], Column] | None = None
    certain: bool = False


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on runs of any length.
MAIL_CUES = "contact|e-?mail|correo|courriel|write"
PHONE_CUES = "call|fax|mobile|phone|tel|telefon|téléphone|teléfono"
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        MAIL_CUES,
        lambda value: F.lit(True),
        certain=True,
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        DIGITS,
        "address|client|host|ip",
        has_byte_parts,
        certain=True,
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        DIGITS,
        "card|carte|karte|tarjeta|visa",
        passes_luhn,
        certain=True,
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        PHONE_CUES,
        has_phone_length,
        certain=True,
    ),
    Kind(
        "spelled_email",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        "[(",
        MAIL_CUES,
    ),
    Kind(
        "local_phone",
        r"(?=[\d(])(?<![\w+.-]|[\d)] )(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\w|[ .-]\d)",
        DIGITS,
        PHONE_CUES,
    ),
    Kind(
        "ssn",
        r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
        DIGITS,
        "social security|ssn",
        is_issued_ssn,
    ),
    Kind(
        "iban",
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b",
        DIGITS,
        "account|iban|konto",
        passes_mod_97,
    ),
    Kind(
        "secret",
        r"""(?<![\w+-])(?=[A-Za-z_+-]*+\d)(?=[\d_+-]*+[A-Za-z])[\w+-]{16,}+(?!@)"""
        r"""|(?<=[:= "'])(?<=(?i:password|passwd|pwd) ?[:=] ?["']?)[^\s"']{6,}+""",
        DIGITS + ":=",
        "bearer|key|passwd|password|pwd|secret|token",
    ),
    Kind(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{NON_NAME_PREFIXES}) )\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        "",
        "dear|dr|frau|herr|madame|monsieur|mrs?|ms|name is|señora?|signed by",
    ),
)


def extract_candidates(text: Column) -> Column:
    """Extract all candidate spans from a text, ordered by kind and then by start.

    Each has `kind`, `start`, `end`, `value`, the context `before` and `after` it, `is_valid` (null for a kind
    without a validator) and `is_cued` (whether a cue word precedes it).
    """

    def match_all_kinds(trigger_chars: Column) -> Column:
        spans_by_kind = [
            F.when(
                trigger_chars.rlike(f"[{re.escape(kind.needs)}]" if kind.needs else ""),
                _find_match_spans(text, kind),
            )
            for kind in KINDS
        ]
        return F.flatten(
            F.filter(F.array(*spans_by_kind), lambda spans: spans.isNotNull())
        )

    # Java matches explicitly listed characters with one table lookup and runs the greedy quantifier in a plain loop.
    # With ranges and a possessive quantifier, this prefilter would cost more than the patterns it skips.
    required_chars = "".join(
        sorted({character for kind in KINDS for character in kind.needs})
    )
    return let(
        F.regexp_replace(text, f"[^{re.escape(required_chars)}]+", ""), match_all_kinds
    )


def _find_match_spans(text: Column, kind: Kind) -> Column:
    """Find one kind's candidates. Spark doesn't return match offsets, so they are summed from gap and match lengths."""

    def compute_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, kind.pattern), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.slice(prefix_scan(segment_lengths, operator.add), 2, F.size(values))
        return F.zip_with(
            values, ends, lambda value, end: _make_span(end - F.length(value), end)
        )

    def expand_to_context(span: Column) -> Column:
        return _make_span(
            F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)),
            span["end"] + CONTEXT_CHARS,
        )

    def build_candidate(span: Column, context: Column) -> Column:
        offset = F.least(span["start"], F.lit(CONTEXT_CHARS))
        length = span["end"] - span["start"]
        before = F.left(context, offset)
        value = context.substr(offset + 1, length)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            value.alias("value"),
            before.alias("before"),
            F.substr(context, offset + length + 1).alias("after"),
            (
                kind.is_valid(value) if kind.is_valid else F.lit(None).cast("boolean")
            ).alias("is_valid"),
            _has_preceding_cue(
                before, kind.cues, words_between=0 if kind.name == "person" else 2
            ).alias("is_cued"),
        )

    def build_candidates(spans: Column) -> Column:
        return F.zip_with(
            spans,
            extract_spans(text, F.transform(spans, expand_to_context)),
            build_candidate,
        )

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    return let(
        matches,
        lambda values: F.when(
            F.size(values) > 0, let(compute_offsets(values), build_candidates)
        ),
    )


def _span_matches(
    span: Column, kinds: str, pattern: str = "", field: str = "value"
) -> Column:
    """Check whether the span has one of the space-separated `kinds` and its `field` matches `pattern`."""
    return span["kind"].isin(kinds.split()) & span[field].rlike(pattern)


def _label_unknown_name(span: Column) -> Column:
    is_known = span["is_cued"] | span["value"].rlike(f"{GIVEN_NAME}|{FAMILY_NAME}")
    return F.when(_span_matches(span, "person") & ~is_known, False)


def _label_key_prefix(span: Column) -> Column:
    has_prefix = span["value"].rlike(f"^(?:{KEY_PREFIXES})")
    return F.when(
        _span_matches(span, "secret") & (has_prefix | ~span["is_cued"]), has_prefix
    )


def _label_non_pii_number(span: Column) -> Column:
    has_non_pii_cue = _has_preceding_cue(
        span["before"], NON_PII_NUMBER_CUES, words_between=1
    )
    return F.when(
        ~_span_matches(span, "person") & ~span["is_cued"] & has_non_pii_cue, False
    )


GIVEN_NAME = f"(?:^| )(?:{GIVEN_NAMES}) "
FAMILY_NAME = f" (?:{FAMILY_NAMES})(?: |$)"
ASSIGNMENT_PATTERN = r"""[:=] ?["']?$"""
SPEECH_PATTERN = r"^,? (?:said|says|wrote|sagte|a dit|dijo|was born)\b"

# Each labeling function returns true for PII, false for non-PII, or null to abstain.
LABELERS: dict[str, Callable[[Column], Column]] = {
    # Patterns
    "validity": lambda span: span["is_valid"],
    "written_out": lambda span: F.when(
        _span_matches(span, "spelled_email local_phone", r"[\[(]"), True
    ),
    "monotony": lambda span: F.when(
        span["value"].rlike(r"^(\w)(?:\W*+\1)++$|^(\p{L}++) \2(?: |$)"), False
    ),
    # Gazetteers
    "given_name": lambda span: F.when(_span_matches(span, "person", GIVEN_NAME), True),
    "family_name": lambda span: F.when(
        _span_matches(span, "person", FAMILY_NAME), True
    ),
    "unknown_name": _label_unknown_name,
    "place_or_body": lambda span: F.when(
        _span_matches(span, "person", rf"\b(?:{LOCATION_AND_ORG_WORDS})\b"), False
    ),
    "mail_provider": lambda span: F.when(
        _span_matches(span, "email spelled_email", rf"\b(?:{MAIL_PROVIDERS})\b"), True
    ),
    "card_network": lambda span: F.when(
        _span_matches(span, "card", f"^(?:{CARD_NETWORK_PREFIXES})[0-9 -]{{11,22}}$"),
        True,
    ),
    "key_prefix": _label_key_prefix,
    "sample_value": lambda span: F.when(
        _span_matches(span, "secret", f"(?i){PLACEHOLDER_WORDS}"), False
    ),
    # Context
    "cue": lambda span: F.when(span["is_cued"], True),
    "assignment": lambda span: F.when(
        span["is_cued"] & _span_matches(span, "secret", ASSIGNMENT_PATTERN, "before"),
        True,
    ),
    "other_number": _label_non_pii_number,
    "speaker": lambda span: F.when(
        _span_matches(span, "person", SPEECH_PATTERN, "after"), True
    ),
}


def _has_preceding_cue(left_context: Column, cues: str, words_between: int) -> Column:
    return left_context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\W++\p{{L}}++){{0,{words_between}}}\W*+$"
    )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")
