"""Encoding texts through their distinct words.

Texts repeat their words, so a worker encodes each distinct word once and
looks the others up.  This is exact for tokenizers that never join characters
across the borders at which the caller splits.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa

from careerscope.llm.arrow import ragged, strings

Encoder = Callable[[list[str]], tuple[list[int], list[int]]]


class WordIds:
    """Maps texts, given as lists of words, to ids; asks ``encode`` for (all ids, ids per word) of new words only.

    When there are over ``max_words``, at most half of them stay known: those
    that most calls have asked for since the last time.
    """

    def __init__(self, encode: Encoder, max_words: int = 300_000):
        self.encode, self.max_words = encode, max_words
        self.number: dict[str, int] = {}
        self.ids, self.lengths, self.starts, self.calls = (
            np.zeros(0, kind) for kind in (np.int32, np.int32, np.int64, np.int32))

    def _forget(self) -> None:
        often = max(2, int(np.partition(self.calls, -(self.max_words // 2))[-(self.max_words // 2)]) + 1)
        kept = self.calls >= often
        self.number = {w: i for i, w in enumerate(compress(self.number, kept.tolist()))}
        lengths = self.lengths[kept]
        self.ids = self.ids[ragged(self.starts[kept], lengths)]
        self.lengths, self.starts = lengths, np.cumsum(lengths, dtype=np.int64) - lengths
        self.calls = np.zeros(len(lengths), np.int32)

    def known(self, words: list[str]) -> np.ndarray:
        """The numbers of distinct words, whose ids are then in ``ids`` from ``starts`` over ``lengths``."""
        if len(self.number) > self.max_words:
            self._forget()
        number = self.number
        if new := [w for w in words if w not in number]:
            ids, lengths = self.encode(new)
            number.update(zip(new, range(len(number), len(number) + len(new))))
            lengths = np.array(lengths, np.int32)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths])
            self.ids = np.concatenate([self.ids, np.array(ids, np.int32)])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.calls = np.concatenate([self.calls, np.zeros(len(new), np.int32)])
        at = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        self.calls[at] += 1
        return at

    def __call__(self, texts: pa.ListArray) -> list[np.ndarray]:
        """The ids of each text."""
        words = texts.flatten().dictionary_encode()
        at = self.known(strings(words.dictionary))[words.indices.to_numpy()]
        lengths = self.lengths[at]
        ids = self.ids[ragged(self.starts[at], lengths)]
        ends = np.cumsum(texts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        return np.split(ids, np.concatenate([[0], np.cumsum(lengths)])[ends[:-1]]) if len(texts) else []
