"""Split texts into words at exactly the same boundaries as tiktoken.

Each regex engine bundles its own Unicode version, so a newly added letter can be a letter in one and unassigned in
the other. Only while finding boundaries, such characters are replaced with placeholders that both classify alike.
"""

import sys
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

Splitter = Callable[[pa.Array], Iterator[list[str]]]

# A long-established member of each class that Unicode keeps adding to, and a code point that it will never assign.
UNICODE_CLASS_PLACEHOLDERS = {r"\p{L}": "ª", r"\p{N}": "²"}
UNASSIGNED = chr(0xFFFF)
SURROGATES = range(0xD800, 0xE000)


def make_word_splitter(pattern: str) -> Splitter:
    """Return a function that yields the matches of `pattern` for each text. The texts must be non-null."""
    word_regex = regex.compile(pattern)
    substitutions = _build_character_substitutions()
    ambiguous_pattern = f"[{UNASSIGNED}{''.join(map(chr, sorted(substitutions)))}]"

    def split(texts: pa.Array) -> Iterator[list[str]]:
        ambiguous_mask = pc.match_substring_regex(texts, ambiguous_pattern).to_pylist()
        for raw, needs_substitution in zip(
            texts.cast(pa.binary()).to_pylist(), ambiguous_mask, strict=True
        ):
            text = raw.decode(errors="replace")
            if needs_substitution:
                yield [
                    text[match.start() : match.end()]
                    for match in word_regex.finditer(text.translate(substitutions))
                ]
            else:
                yield word_regex.findall(text, concurrent=False)

    return split


def _build_character_substitutions() -> dict[int, str]:
    """Map each code point that the two installed regex engines classify differently to its placeholder."""
    all_chars = "".join(
        map(
            chr,
            chain(range(SURROGATES.start), range(SURROGATES.stop, sys.maxunicode + 1)),
        )
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    substitutions = {}
    for char_class, placeholder in UNICODE_CLASS_PLACEHOLDERS.items():
        # Encoding drops anything the pattern doesn't match, so a round trip keeps only the characters in the class.
        probe = tiktoken.Encoding(
            "probe", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_chars = set(probe.decode(probe.encode_ordinary(all_chars)))
        regex_chars = set(regex.findall(char_class, all_chars))
        substitutions |= dict.fromkeys(
            regex_chars - tiktoken_chars, UNASSIGNED
        ) | dict.fromkeys(tiktoken_chars - regex_chars, placeholder)
    return str.maketrans(substitutions)
