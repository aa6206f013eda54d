import random

import corpus_pipeline


def test_benchmark_passages_leave_long_documents(spark, documents, tmp_path):
    item = " ".join(f"q{i}" for i in range(15))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    filler = "some words " * 300
    docs = documents([f"{filler}{item} end", f"short {item}", "clean"])
    got = corpus_pipeline.remove_benchmark_items(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == {0: f"{filler} end", 2: "clean"}


def _kept(stage, spark, docs, folder=""):
    return sorted(((r.doc_id, r.text) for r in stage(spark, docs, folder).collect()), key=str)


def test_rows_with_null_or_shared_ids_are_judged_by_themselves(spark, documents, tmp_path):
    rng = random.Random(5)
    a, b, c = (" ".join(f"w{rng.randrange(10_000)}" for _ in range(80)) for _ in range(3))
    spark.createDataFrame([(1, c)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = documents([(1, a), (1, "..."), (None, "?"), (None, b)], ["en"] * 4)
    assert _kept(corpus_pipeline.keep_known_languages, spark, docs) == [(1, a), (None, b)]

    docs = documents([(None, a), (2, a), (2, b), (2, b), (3, a), (None, c), (None, c)])
    assert _kept(corpus_pipeline.keep_one_of_near_duplicates, spark, docs) == sorted(
        [(2, a), (2, b), (None, c)], key=str)

    docs = documents([(None, f"{a} tail"), (2, a), (2, f"more {b}"), (5, f"{b} end")])
    assert _kept(corpus_pipeline.cut_repeated_passages, spark, docs) == sorted(
        [(None, "tail"), (2, a), (2, f"more {b}"), (5, "end")], key=str)

    docs = documents([(1, a), (1, c), (None, c), (None, b)])
    assert _kept(corpus_pipeline.remove_benchmark_items, spark, docs, str(tmp_path)) == [(1, a), (None, b)]


def test_encoding_gives_ids_and_the_text_decoded_from_them(spark, documents):
    got = corpus_pipeline.encode_as_pieces(spark, documents(["Two  words\n", None]), "").collect()
    assert {r.doc_id: (r.text, len(r.ids) > 0) for r in got} == {0: ("Two  words\n", True), 1: ("", False)}


def test_unlabelled_documents_with_letters_stay(spark, documents):
    docs = documents(["Some text", "한", "12 !", "", None])
    assert _kept(corpus_pipeline.keep_known_languages, spark, docs) == [(0, "Some text"), (1, "한")]
