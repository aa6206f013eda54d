import hashlib
import random
import re

from careerscope.llm import benchmark_overlap as overlap

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def _brute(text, items):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        w = _words(item_text)
        size = min(13, len(w))
        windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


def _case():
    rng = random.Random(11)
    word = lambda: rng.choice(["a", "B", "ça", "the", "x9"]) if rng.random() < .5 else f"w{rng.randrange(40)}"
    items = [(f"i{k}", " ".join(word() for _ in range(n))) for k, n in enumerate([13, 14, 30, 5, 2, 1, 40, 25])]
    items += [("same", items[2][1]), ("inner", " ".join(items[6][1].split()[5:30])), ("no words", "?!"), ("null", None)]
    texts = [None, "", "...", "La-la"]
    for _ in range(40):
        parts = [" ".join(word() for _ in range(rng.randrange(25)))]
        for _ in range(rng.randrange(3)):
            item = (rng.choice(items)[1] or "").split()
            parts += [", ".join(item[rng.randrange(3):]), " ".join(word() for _ in range(rng.randrange(60)))]
        texts.append(" ".join(parts))
    return texts, items


def test_overlaps_equal_brute_force(spark, documents):
    texts, items = _case()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = {i: _brute(t, [x for x in items if x[1]]) for i, t in enumerate(texts)}
    for r in overlap.contaminated_documents(documents(texts), benchmark).collect():
        n, hit, found = want[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert r.contaminated == (hit > 0 and 20 * hit >= n)


def test_items_split_over_several_automata_give_the_same(spark, documents):
    texts, items = _case()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    one = overlap.benchmark_overlaps(documents(texts), benchmark)
    many = overlap.benchmark_overlaps(documents(texts), benchmark, automaton_chars=300)
    covered = lambda df: {r.doc_id: (r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, sorted(r["items"]))
                          for r in df.collect()}
    assert covered(one) == covered(many)


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert [r.n_hit for r in overlap.contaminated_documents(documents(["some text"]), nothing).collect()] == [0]
    assert overlap.contaminated_documents(documents(["x"]).limit(0), nothing).count() == 0


def test_repeated_rows_stay_whatever_the_number_of_automata(spark, documents):
    texts, items = _case()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    table = documents([(7, items[2][1]), (7, items[2][1]), (7, "another text"), (None, "a"), (None, "b c")])
    rows = lambda **limit: sorted((r.doc_id or 0, r.n_words, len(r.spans)) for r in overlap.benchmark_overlaps(
        table, benchmark, **limit).collect())
    assert len(rows()) == 5 and rows() == rows(automaton_chars=300)


def test_passages_are_cut_from_documents_that_stay(spark, documents):
    item = [f"q{i}" for i in range(20)]
    benchmark = spark.createDataFrame([("i", " ".join(item)), ("short", "só-so x")], "item_id string, text string")
    filler = "Ein  Wort,\n" * 400
    # The words around the inner passage make up another one.
    nested = " ".join([*item[:7], *item, *item[7:14]])
    texts = [None, "", filler, f"{filler}({', '.join(item[2:18]).upper()})! é só so; X.", f"{filler}{nested} end",
             f"few words {' '.join(item)}"]
    got = {r.doc_id: r for r in overlap.without_overlaps(documents(texts), benchmark).collect()}
    assert {i: r.text for i, r in got.items()} == {
        0: None, 1: "", 2: filler, 3: f"{filler}()! é .", 4: f"{filler} end"}
    assert got[3].fingerprint == "own"
