"""Cache token ids so each distinct word is tokenised once per task. A few thousand words make up most of any text."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import count, islice

import numpy as np
import pyarrow as pa

from keelwatch.llm.arrays import sizes_to_offsets, to_list_array, concat_ranges

# The cache is cleared when it exceeds either limit, which keeps it under roughly 200 MB.
MAX_WORDS = 1_200_000
MAX_TOKENS = 8_000_000


class WordCache:
    """Memoises `encode_words`, a function that maps a list of words to their lists of token ids."""

    def __init__(self, encode_words: Callable[[list], pa.ListArray]):
        self._encode_words = encode_words
        self._forget()

    def encode(self, texts: Iterable[list]) -> pa.ListArray:
        """Return the token ids for one or more texts, each given as a list of words."""
        if len(self._slots) > MAX_WORDS or len(self._ids) > MAX_TOKENS:
            self._forget()
        num_cached = len(self._slots)
        slots_by_text = [
            np.fromiter(map(self._slots.__getitem__, words), np.int64, len(words))
            for words in texts
        ]
        if new_words := list(
            islice(reversed(self._slots), len(self._slots) - num_cached)
        ):
            encoded = self._encode_words(new_words[::-1])
            self._bounds = np.concatenate(
                [self._bounds, len(self._ids) + np.cumsum(encoded.value_lengths())]
            )
            self._ids = np.concatenate(
                [self._ids, encoded.flatten().to_numpy()], dtype=np.int32
            )
        slots = np.concatenate(slots_by_text)
        starts = self._bounds[slots]
        sizes = self._bounds[slots + 1] - starts
        return to_list_array(
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[sizes_to_offsets([*map(len, slots_by_text)])],
        )

    def _forget(self) -> None:
        self._slots = defaultdict(count().__next__)
        self._ids = np.zeros(0, np.int32)
        self._bounds = np.zeros(1, np.int64)
