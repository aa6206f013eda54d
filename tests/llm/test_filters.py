"""Language, quality and URL filters, and shards."""

import os
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from careerscope.llm import language_id, shards, text_outliers, url_filter


def test_phrases_are_the_longest_matches():
    rng = random.Random(4)
    training = "".join(rng.choice("abc") for _ in range(300))
    texts = ["", "d", "abc" * 300, *["".join(rng.choice("abcd") for _ in range(rng.randrange(500))) for _ in range(20)]]
    codes = lambda t: np.array([" abcd".index(c) for c in t], np.uint8)

    def phrases(text):
        n = at = 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at:at + size + 1] in training:
                size += 1
            n, at = n + 1, at + size
        return n

    got = language_id.count_phrases(language_id.automaton(codes(training), 5), [codes(t) for t in texts])
    cut = language_id.STRETCH
    assert got.tolist() == [sum(phrases(t[i:i + cut]) for i in range(0, len(t), cut)) for t in texts]


def test_languages_of_held_out_documents(spark, data_root):
    found = language_id.identify_languages(spark, os.path.join(data_root, "sf0.01"))
    truth = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")))
    assert right.first()[0] > 0.96


def test_texts_of_no_language(documents):
    texts = [None, "", "12 + 3!", "the cat sat on the mat", "le chat est sur le tapis"]
    labelled = documents(["the dog and the cat are on the mat", "le chien et le chat sont sur le tapis"], ["en", "fr"])
    got = {r.doc_id: r for r in language_id.predict_languages(documents(texts), labelled).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "fr"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language_id.predict_languages(documents(texts), labelled.limit(0)).collect()} == {"und"}


def test_text_counts():
    text = "é b c\n\né b c\né b c\n#x | $ y z\n \n \n"
    n_words = len(text.split())
    assert text_outliers.text_counts(text.encode()) == (n_words, sum(map(len, text.split())), 3, 2, 9)
    assert text_outliers.text_counts(b"") == (0, 0, 0, 0, 0)


def test_outliers_among_plain_texts(documents):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("etaoin") for _ in range(rng.randrange(2, 9)))
    plain = [" ".join(word() for _ in range(rng.randrange(60, 300))) for _ in range(300)]
    junk = [" ".join(word() + "$$$" for _ in range(100)) for _ in range(20)]
    short = [None, "", "few words"]
    got = {r.doc_id: r for r in text_outliers.judge_quality(documents(plain + junk + short)).collect()}
    assert sum(got[i].kept for i in range(300)) >= 298
    assert not any(got[i].kept for i in range(300, 323))
    assert all(got[i].base_failed for i in range(320, 323))


def test_estimates_reject_what_the_least_determinant_of_all_subsets_does(spark):
    rng, floor = np.random.default_rng(3), np.diag(text_outliers.FLOOR ** 2)
    cells = {}
    for cell, odd in (("a", 0), ("b", 3), ("c", 4)):
        points = rng.normal([1.5, 0, 0, 0.3], [0.1, 0.05, 0.05, 0.1], (16, 4))
        points[:odd] += [0.2, 4, 0, 1]  # odd texts that lie together
        cells[cell] = points
    rows = [(cell, *map(float, p)) for cell, points in cells.items() for p in points]
    vectors = spark.createDataFrame(rows, "cell string, x0 double, x1 double, x2 double, x3 double")
    found = {r.cell: r for r in text_outliers.robust_estimates(vectors).collect()}

    def rejected(points, centre, inverse):
        d = points - centre
        return (np.einsum("ni,ij,nj->n", d, inverse, d) > text_outliers.CUTOFF).tolist()

    for (cell, points), odd in zip(cells.items(), (0, 3, 4)):
        subsets = (points[list(s)] for s in combinations(range(16), 12))
        spread, best = min(((text_outliers.CONSISTENCY * np.cov(s.T, bias=True) + floor, s) for s in subsets),
                           key=lambda x: np.linalg.det(x[0]))
        want = rejected(points, best.mean(axis=0), np.linalg.inv(spread))
        r = found[cell]
        assert rejected(points, np.array(r.centre), np.array(r.inverse).reshape(4, 4)) == want == [i < odd for i in range(16)]


def test_few_texts_repeated_rows_and_empty_tables_are_judged(documents):
    plain = "some plain words that say this and that of a day in town " * 2
    texts = [" ".join(random.Random(i).sample((plain + "with more of it and a river near the old mill road").split() * 3, 60))
             for i in range(8)]
    junk = " ".join(f"$$$$$%%%%{i}" for i in range(60))
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4]), (9, junk)]
    got = text_outliers.judge_quality(documents(rows)).collect()
    assert len(got) == len(rows) and [r.doc_id for r in got if not r.kept and not r.base_failed] == [9]
    assert text_outliers.judge_quality(documents(["x"]).limit(0)).count() == 0


def test_url_rules_and_model(spark):
    urls = ["https://A.org/x", "http://www.example.org/es/1", "http://example.org/en/12?q", "https://x.org", None, "no url",
            "https://notexample.org/es/", "ftp://big-casino.test/en/3", "https://garden.test/en/3#/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.labelled_urls(spark)).collect()}
    assert [got[i].rule for i in range(9)] == [
        "org/", "example.org/es/", "example.org/en/1", None, None, None, "org/", None, None]
    assert [got[i].verdict for i in (0, 1, 2, 6, 7, 8)] == ["allow", "block", "block", "allow", "block", "allow"]
    assert (got[2].host, got[2].path, got[4].host, got[5].path) == ("example.org", "/en/12", "", "")


def test_urls_of_repeated_rows_and_empty_tables(spark):
    rows = [(1, "https://a.org/x", "own"), (1, "https://a.org/x", "own"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, verdict string")
    labelled = url_filter.labelled_urls(spark)
    got = url_filter.judge_urls(pages, labelled).select("page_id", "host", "rule").collect()
    assert sorted(map(tuple, got), key=str) == [(1, "a.org", "org/"), (1, "a.org", "org/"), (None, "", None)]
    assert url_filter.judge_urls(pages.limit(0), labelled).count() == 0


def test_shards_fit_their_limit(spark, documents, tmp_path):
    rng = random.Random(8)
    texts = ["x" * rng.randrange(2000) for _ in range(400)] + ["y" * 9000, None, ""]
    shards.write_shards(documents(texts).withColumn("shard", F.lit(1)), f"{tmp_path}/s", max_bytes=5000)
    got = spark.read.parquet(f"{tmp_path}/s")
    sizes = got.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("size"), F.count("*").alias("n")).collect()
    assert all((r["size"] or 0) <= 5000 or r["n"] == 1 for r in sizes)
    assert sorted(r.doc_id for r in got.collect()) == list(range(403)) and "shard_" in got.columns
    names = [r.shard for r in sizes]
    assert not any(a != b and b.startswith(a) for a in names for b in names)
