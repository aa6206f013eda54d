import random

from careerscope.llm.repeated_passages import repeated_passages, without_repeats

SIZE = 50


def _brute(rows):
    """Every word that lies in a passage of 50 words found at an earlier place."""
    seen, hit = set(), set()
    for doc_id, text in sorted(set(rows)):
        words = (text or "").split()
        for start in range(len(words) - SIZE + 1):
            passage = tuple(words[start:start + SIZE])
            if passage in seen:
                hit.update((doc_id, i) for i in range(start, start + SIZE))
            seen.add(passage)
    return hit


def _rows():
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(300)}"
    shared = [[word() for _ in range(n)] for n in (49, 50, 51, 60, 200)]
    rows = []
    for i in range(50):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(shared)[rng.choice([0, 0, 3, 10]):] + [word() for _ in range(rng.randrange(30))]
        rows.append((i, " ".join(words)))
    return rows + [rows[5], rows[9], (60, None), (61, ""), (62, "la " * 200), (63, "short text")]


def test_passages_equal_brute_force(documents):
    rows = _rows()
    got = [(r.doc_id, i) for r in repeated_passages(documents(rows)).collect() for i in range(r.start, r.end)]
    assert len(got) == len(set(got)) and set(got) == _brute(rows)


def test_cut_texts_keep_all_other_words_and_columns(documents):
    rows = _rows()
    table = documents(rows)
    got = without_repeats(table)
    assert got.columns == table.columns and got.count() == len(rows)
    hit, before = _brute(rows), dict(rows)
    for r in got.collect():
        if before[r.doc_id] is None:
            assert r.text is None
        else:
            words = before[r.doc_id].split()
            assert r.text.split() == [w for i, w in enumerate(words) if (r.doc_id, i) not in hit]


def test_empty_table_and_rows_without_id(documents):
    text = " ".join(map(str, range(80)))
    assert repeated_passages(documents([text]).limit(0)).count() == 0
    kept = without_repeats(documents([(None, text), (1, text), (2, text)]))
    assert sorted((r.doc_id or 0, len(r.text)) for r in kept.collect()) == [(0, len(text)), (1, len(text)), (2, 0)]
