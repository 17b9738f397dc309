"""Allow or block URLs using wildcard rules, evaluated together by a bit-parallel automaton.

Each rule compiles to a glob over the canonical form of a URL, `.host#path`. The globs are packed into an array of
64-bit words, one bit per state, and each Shift-And step (Baeza-Yates and Gonnet, 1992) advances them all by one
byte. The cost per byte is the same for every URL, and there is no backtracking.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.arrays import to_byte_buffer
from keelwatch.llm.corpus import text_or_empty, with_fields

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Safe as a separator because it cannot appear in a host or a path. No wildcard matches it.
HOST_PATH_SEPARATOR = "#"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The masks take 64 bytes per state. Longer rule lists are split into several automata that run sequentially.
MAX_STATES = 1 << 18
MAX_STATE_WORDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`.

    In both parts `*` matches any characters and `?` matches one. A trailing `$` anchors the end of the path.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or HOST_PATH_SEPARATOR in self.name:
            raise ValueError(f"Not a URL rule: {self}")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def is_literal(self) -> bool:
        return not re.search(r"[*?]", self.name)

    @property
    def glob(self) -> bytes:
        path = self.path[:-1] if self.path.endswith("$") else f"{self.path}*"
        return (
            f"*.{self.host}".encode().lower() + f"{HOST_PATH_SEPARATOR}{path}".encode()
        )


# Gambling, pharmacy spam and pornography hosts, and paths that never contain prose.
SPAM_RULES = (
    *(
        UrlRule(BLOCK, host)
        for host in (
            "*casino*",
            "*poker*",
            "*-bets.*",
            "*-pills.*",
            "*viagra*",
            "*porn*",
        )
    ),
    *(
        UrlRule(BLOCK, "*", path)
        for path in ("*/wp-admin/", "*/wp-login.php", "/cart/", "/checkout/")
    ),
    *(
        UrlRule(BLOCK, "*", f"*.{suffix}$")
        for suffix in ("exe", "zip", "jpg", "png", "gif", "mp?", "css")
    ),
)


def classify_urls(
    df: DataFrame, rules: Sequence[UrlRule], *, url: str = "url", otherwise: str = ALLOW
) -> DataFrame:
    """Add each row's `host`, `path`, matching `rule` and `verdict`, replacing any columns with those names.

    The host follows the first `://`, with ASCII letters lower-cased; the path excludes the query and fragment.
    Literal rules take precedence, then longer rules, then list order. A URL that matches no rule gets a null rule
    and the verdict `otherwise`. A null URL, or one without `://`, has an empty host and path, and is blocked unless
    a rule allows it. Rows are classified independently without a shuffle, so duplicates are preserved. URLs are
    never truncated, and empty input produces empty output.
    """
    ranked_rules = sorted(
        rules, key=lambda rule: (not rule.is_literal, -len(rule.name))
    )

    @F.arrow_udf("rule string, verdict string")
    def match_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = list(_build_automata([rule.glob for rule in ranked_rules]))
        result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
        outcomes = pa.array(
            [*((rule.name, rule.verdict) for rule in ranked_rules), (None, None)],
            result_type,
        )
        for urls in batches:
            rule_indices = np.full(len(urls), len(ranked_rules))
            for offset, automaton in reversed(automata):
                matches = automaton.first_match(urls)
                rule_indices = np.where(matches >= 0, offset + matches, rule_indices)
            yield outcomes.take(rule_indices)

    def extract_part(group: int) -> Column:
        return F.regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, group)

    parsed_df = df.withColumns(
        {
            "host": F.translate(extract_part(1), UPPER_CASE, UPPER_CASE.lower()),
            "path": extract_part(2),
        }
    )
    classified_df = with_fields(
        parsed_df,
        match_rules(F.concat(F.lit("."), "host", F.lit(HOST_PATH_SEPARATOR), "path")),
    )
    return classified_df.withColumn(
        "verdict",
        F.coalesce("verdict", F.when(F.col("host") == "", BLOCK).otherwise(otherwise)),
    )


class GlobAutomaton:
    """Globs compiled to Shift-And bitmasks. Each glob has a start state plus one state per byte other than `*`."""

    def __init__(self, globs: Sequence[bytes]):
        num_states = -(-sum(map(_state_count, globs)) // 64) * 64
        enter, stay = np.zeros((2, num_states, 256), bool)
        start, accept = np.zeros((2, num_states), bool)
        wildcard_mask = np.arange(256) != ord(HOST_PATH_SEPARATOR)
        continuation_mask = np.arange(256) >> 6 == 0b10
        self.glob_of = np.full(num_states, -1)
        state = 0
        for index, glob in enumerate(globs):
            start[state] = True
            for byte in glob:
                if byte == ord("*"):
                    stay[state] = wildcard_mask
                    continue
                state += 1
                if byte == ord("?"):
                    enter[state], stay[state] = (
                        wildcard_mask & ~continuation_mask,
                        continuation_mask,
                    )
                else:
                    enter[state, byte] = True
            accept[state], self.glob_of[state] = True, index
            state += 1
        self.enter, self.stay, self.start, self.accept = map(
            _pack_bits, (enter.T, stay.T, start, accept)
        )

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or -1 if none does."""
        matches = np.full(len(texts), -1)
        batch_size = max(1, MAX_STATE_WORDS_PER_BATCH // len(self.start))
        for offset in range(0, len(texts), batch_size):
            accepted = self._run(texts[offset : offset + batch_size]) & self.accept
            bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")
            matches[offset : offset + batch_size] = np.where(
                accepted.any(axis=1), self.glob_of[bits.argmax(axis=1)], -1
            )
        return matches

    def _run(self, texts: pa.Array) -> np.ndarray:
        """Return each text's final states. Sorting longest first keeps the unfinished texts in the leading rows."""
        data, offsets = to_byte_buffer(texts)
        order = np.argsort(-np.diff(offsets))
        starts = offsets[order]
        sizes = np.diff(offsets)[order]
        states = np.tile(self.start, (len(texts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes[0])).tolist()
        ):
            byte = data[starts[:num_active] + position]
            active = states[:num_active]
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
            active[:] = shifted & self.enter[byte] | active & self.stay[byte]
        return states[np.argsort(order)]


def _build_automata(globs: Sequence[bytes]) -> Iterator[tuple[int, GlobAutomaton]]:
    """Split consecutive globs into automata of bounded size, yielding each with the index of its first glob."""
    start, num_states = 0, 0
    for end, glob in enumerate(globs, 1):
        num_states += _state_count(glob)
        if num_states >= MAX_STATES or end == len(globs):
            yield start, GlobAutomaton(globs[start:end])
            start, num_states = end, 0


def _state_count(glob: bytes) -> int:
    return len(glob) - glob.count(b"*") + 1


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )
