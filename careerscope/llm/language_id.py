"""Language identification by cross-parsing.

A text is cut into phrases, each the longest that also occurs in a language's
training text; a text in that language needs fewer of them.  The training
text of each language is held in a suffix automaton, as a table of states by
letters, and numpy moves thousands of stretches of text through it together,
one character a step.  The phrases, times the bits that name a place in the
training text, estimate the text's length if written in terms of that
language; the language with the fewest bits wins.

Only letters count: capitals are lowered and everything between words is one
space.  Texts are read whole, in stretches of ``STRETCH`` characters, each of
which begins a phrase.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerscope.llm.arrow import slices, texts
from careerscope.llm.worker_models import one_at_a_time

UNDETERMINED = "und"
TRAIN_CHARS = 40_000     # training text per language
TRAIN_TOTAL = 2_000_000  # and of all languages together
TRAIN_PIECE = 1_000      # characters taken from one document
STRETCH = 512
LETTERS = 96             # letters with a code of their own; the others share OTHERS codes
OTHERS = 16


class Alphabet:
    """Codes of characters: 0 between words, then one for each frequent letter, then shared ones."""

    def __init__(self, training: Iterable[str]):
        seen = Counter(c for t in training for c in t.lower() if c.isalpha())
        own = {c: i + 1 for i, (c, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:LETTERS])}
        self.size = len(own) + 1 + OTHERS
        self.codes = np.zeros(0x110000, np.uint8)
        for i in range(0x110000):
            if (c := chr(i)).isalpha():
                self.codes[i] = own.get(c.lower()) or len(own) + 1 + i % OTHERS

    def encode(self, text: str) -> np.ndarray:
        """The codes of a text, runs of non-letters as one 0 and none at the ends."""
        found = self.codes[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
        kept = found > 0
        kept[1:] |= found[:-1] > 0
        found = found[kept]
        return found[:-1] if len(found) and not found[-1] else found


def automaton(text: np.ndarray, alphabet: int) -> np.ndarray:
    """The suffix automaton of a coded text as a table [state, code] of states; 0, the start, means no way on."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and c not in following[at]:
            following[at][c] = new
            at = link[at]
        if at >= 0:
            to = following[at][c]
            if length[to] > length[at] + 1:
                clone = len(following)
                following.append(dict(following[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = clone
                while at >= 0 and following[at].get(c) == to:
                    following[at][c] = clone
                    at = link[at]
                to = clone
            link[new] = to
    table = np.zeros((len(following), alphabet), np.int32)
    for state, ways in enumerate(following):
        table[state, list(ways)] = list(ways.values())
    return table


def count_phrases(table: np.ndarray, coded: list[np.ndarray]) -> np.ndarray:
    """How many phrases of the automaton's text each coded text takes."""
    pieces = [-(-len(c) // STRETCH) for c in coded]
    owner = np.repeat(np.arange(len(coded)), pieces)
    starts = np.concatenate([[0], np.cumsum([len(c) for c in coded])])
    first = np.concatenate([np.arange(n) * STRETCH for n in pieces]) if coded else np.zeros(0, np.int64)
    sizes = np.minimum(np.array([len(c) for c in coded], np.int64)[owner] - first, STRETCH)
    order = np.argsort(-sizes, kind="stable")
    at, sizes, owner = (starts[owner] + first)[order].astype(np.int64), sizes[order], owner[order]
    text = np.concatenate(coded) if coded else np.zeros(0, np.uint8)
    flat, width, begin = table.ravel(), table.shape[1], table[0]
    state, phrases = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    for step in range(int(sizes[0]) if len(sizes) else 0):
        active = int(np.searchsorted(-sizes, -step, side="left"))
        letter = text[at[:active] + step]
        to = flat[state[:active] * width + letter]
        new = (to == 0) | (state[:active] == 0)
        phrases[:active] += new
        state[:active] = np.where(to == 0, begin[letter], to)
    return np.bincount(owner, phrases, len(coded))


class LanguageModel:
    """Automata of the labelled training texts, (language, text) pairs."""

    def __init__(self, labelled: list[tuple[str, str]]):
        self.languages = sorted({lang for lang, _ in labelled})
        self.alphabet = Alphabet(t for _, t in labelled)
        limit = min(TRAIN_CHARS, TRAIN_TOTAL // max(1, len(self.languages)))
        self.tables, self.bits = [], []
        for language in self.languages:
            coded = [np.append(self.alphabet.encode(t), 0) for lang, t in labelled if lang == language]
            text = np.concatenate(coded)[:limit].astype(np.uint8)
            self.tables.append(automaton(text, self.alphabet.size))
            self.bits.append(np.log2(len(text) + 2))

    def predict(self, found: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text and how much shorter it makes the text than the next best (0 to 1)."""
        coded = [self.alphabet.encode(t) for t in found]
        if not self.languages:
            return [UNDETERMINED] * len(found), [0.0] * len(found)
        cost = np.stack([b * count_phrases(t, coded) for t, b in zip(self.tables, self.bits)])
        best = cost.argmin(axis=0)
        least = np.sort(cost, axis=0)
        second = least[1] if len(cost) > 1 else least[0] * np.inf
        with np.errstate(invalid="ignore", divide="ignore"):
            score = np.nan_to_num(1 - least[0] / second)
        return ([self.languages[b] if len(c) else UNDETERMINED for b, c in zip(best, coded)],
                [float(s) if len(c) else 0.0 for s, c in zip(score, coded)])


@one_at_a_time
def _worker_model(labelled: tuple[tuple[str, str], ...]) -> LanguageModel:
    """A worker builds the model once and keeps it from task to task."""
    return LanguageModel(list(labelled))


def training_sample(labelled: DataFrame) -> list[tuple[str, str]]:
    """(lang, text) pairs from rows with both: about ``TRAIN_CHARS`` characters a language, spread over its documents."""
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return []
    wanted = 4 * TRAIN_CHARS // TRAIN_PIECE  # some documents are short
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(wanted / n)) for k, n in counts.items()])
    drawn = usable.where(F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1_000_003)) < share * 1_000_003)
    rows = drawn.select("lang", F.substring("text", 1, TRAIN_PIECE).alias("text"), F.xxhash64("doc_id").alias("h"))
    return [(r.lang, r.text) for r in sorted(rows.collect(), key=lambda r: (r.lang, r.h, r.text))]


def predict_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``documents``, learnt from ``labelled`` (doc_id, lang, text).

    The answer is ``und`` with score 0 for a NULL text, one without letters,
    and for all if nothing is labelled.  Of languages that tie, the first by
    name wins, with score 0.
    """
    rows = tuple(training_sample(labelled))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _worker_model(rows)
        for b in slices(batches, "text"):
            languages, scores = model.predict(texts(b, "text"))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of ``folder``, learnt from the two thirds that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = predict_languages(documents, documents.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
