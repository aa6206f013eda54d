import math
import random
import re
from collections import Counter

import pytest

from careerscope.llm.lexical_search import search_documents

ITEMS = "item_id bigint, text string, score bigint"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(text or "")]


def _plain(docs, items, hits):
    """All scores, without any bound."""
    counts = [(i, Counter(_words(t))) for i, t in docs if _words(t)]
    sizes = [sum(c.values()) for _, c in counts]
    n, df = len(counts), Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scored = []
        for (i, c), size in zip(counts, sizes):
            m = 75 + 25 * size * n // sum(sizes)
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) *
                    (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in _words(text) if w in c)
            if s > 0:
                scored.append((-s, i is None, i or 0, i))
        out += [(item, r, i, -s) for r, (s, _, _, i) in enumerate(sorted(scored)[:hits], 1)]
    return sorted(out, key=repr)


def _found(spark, documents, docs, items, **options):
    rows = spark.createDataFrame([(i, t, 7) for i, t in items], ITEMS)
    return sorted([tuple(r) for r in search_documents(documents(docs), rows, **options).collect()], key=repr)


@pytest.mark.parametrize("block_chars", [300, 500_000])
def test_hits_equal_all_scores(spark, documents, block_chars):
    rng = random.Random(11)
    word = lambda: f"w{min(int(rng.expovariate(0.03)), 300)}"
    docs = [(i, " ".join(word() for _ in range(rng.choice([1, 5, 60, 400])))) for i in range(900)]
    docs += [(2000 + i, docs[7][1]) for i in range(50)]  # ties
    items = [(k, " ".join(word() for _ in range(rng.randrange(1, 40)))) for k in range(30)]
    items += [(30, docs[7][1]), (31, "W1, w1 É é_é w1-w2"), (32, "unheard")]
    docs += [(5000, "É é é"), (5001, "é É W1 w2")]
    assert _found(spark, documents, docs, items, block_chars=block_chars) == _plain(docs, items, 20)


def test_odd_rows(spark, documents):
    docs = [(None, "a b"), (1, "a b"), (1, "a c"), (2, None), (3, ""), (4, " .,! "), (5, "a " * 70_000), (6, "z")]
    items = [(1, "a b"), (1, "a b"), (1, "c"), (None, "z"), (2, None), (3, ""), (4, "...")]
    assert _found(spark, documents, docs, items) == _plain(docs, items, 20)


def test_empty_tables(spark, documents):
    assert _found(spark, documents, [], [(1, "a")]) == []
    assert _found(spark, documents, [(1, "a")], []) == []
