import random

import numpy as np
import xxhash

from careerscope.llm.near_duplicates import fingerprint_links, near_duplicate_groups, simhash


def _plain_simhash(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in low).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ["", "One", "One two\x1cx three", "a b c d A B c É é", "x " * 70_000, " \n\t"]:
        assert simhash(text.encode(), 3) % (1 << 64) == _plain_simhash(text)


def _brute_groups(prints):
    """Least id of each component of fingerprints within two bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_equal_all_pairs(documents):
    rng = random.Random(5)
    texts = [None, "", "  ", "only two"]
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(400)]
        for _ in range(rng.randrange(1, 6)):
            words[rng.randrange(400)] = "edit"
            texts.append(" ".join(words))
    got = near_duplicate_groups(documents(texts)).collect()
    want = _brute_groups({i: _plain_simhash(t) for i, t in enumerate(texts)})
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(texts)


def test_links_connect_everything_within_the_radius(spark):
    rng = np.random.default_rng(1)
    base = int(rng.integers(1 << 62))
    prints = {base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (40, 2))}
    prints |= {int(x) for x in rng.integers(1 << 62, size=40)}
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    links = [(r.a, r.b) for r in fingerprint_links(rows).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    root = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == _brute_groups({p: p for p in prints})


def test_repeated_rows_and_empty_table(documents):
    rows = documents([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (7, "a b c d")])
    assert sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_groups(rows).collect()) == [
        (0, 1), (1, 1), (1, 1), (7, 1)]
    assert near_duplicate_groups(rows.limit(0)).count() == 0
