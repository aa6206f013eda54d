import random

from careerscope.llm.word_graph import without_repeated_windows


def _plain(rows, size=13):
    """(doc_id, n_words, n_removed, kept) by comparing all windows of words."""
    words = [(i, [w for w in (t or "").translate({c: 32 for c in range(9, 14)}).split(" ") if w]) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - size + 1) if i is not None else ():
            key = tuple(w[k:k + size])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = {k + d for k in range(len(w) - size + 1) if i is not None and first[tuple(w[k:k + size])] < i
                for d in range(size)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


def _found(rows, documents):
    return sorted([tuple(r) for r in without_repeated_windows(documents(rows)).collect()], key=repr)


def test_removed_words_equal_all_windows(documents):
    rng = random.Random(3)
    common = [[f"p{j}w{k}" for k in range(rng.choice([12, 13, 14, 40]))] for j in range(6)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "few words"), (4, "é\x1cü " * 30), (5, "é\x1cü " * 13)]
    for i in range(6, 90):
        words = []
        for _ in range(rng.randrange(1, 6)):
            words += rng.choice(common)[rng.randrange(3):] if rng.random() < 0.6 else [
                f"w{rng.randrange(3)}" for _ in range(rng.randrange(40))]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    rows += [(90 + i, rows[20 + i][1]) for i in range(5)]  # exact copies
    rng.shuffle(rows)
    assert _found(rows, documents) == _plain(rows)


def test_passage_that_most_documents_share(documents, spark):
    passage = " ".join(f"s{k}" for k in range(30))
    rows = [(i, f"a{i} {passage} b{i}") for i in range(400)]
    assert _found(rows, documents) == _plain(rows)


def test_rows_without_or_with_shared_ids(documents):
    text, other = " ".join(map(str, range(20))), " ".join(map(str, range(100, 120)))
    rows = [(None, text), (None, text), (3, text), (3, other), (3, text), (5, other + " " + text)]
    assert _found(rows, documents) == _plain(rows)


def test_long_text_and_empty_table(documents):
    rng = random.Random(1)
    long = " ".join(rng.choice("abc") for _ in range(60_000))
    rows = [(1, long), (2, long[1000:3000] + " end")]
    assert _found(rows, documents) == _plain(rows)
    assert _found([], documents) == []


def test_texts_without_repeats(documents):
    rows = [(i, " ".join(f"{i}-{k}" for k in range(20 * i))) for i in range(40)]
    assert _found(rows, documents) == _plain(rows)
