"""Token files and SentencePiece ids against the libraries' own encoders, and exact round trips."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from careerscope.llm import pieces, token_files
from careerscope.llm.word_ids import WordIds

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _texts():
    rng = random.Random(2)
    bits = [" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "\x00", "a", "Th", "ing", "É", "é", "Σ", "ß", "'s", "'",
            "12", "!!", ".,", "***", "한", "😀", "<|endoftext|>", "<s>", "<0x0A>", "====", "aaaa"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(14))) for _ in range(1500)]
    return [None, "", " ", "word " * 40_000, *texts]


def test_packing_is_exact():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 1], np.uint32)
    for n in range(len(values) + 1):
        control, data = token_files.pack(values[:n])
        assert (token_files.unpack(control, data, n) == values[:n]).all() and len(control) == -(-n // 4)


def test_runs_are_packed_together_as_each_alone():
    values, counts = np.arange(0, 3_000_000, 70_001) % 70_000, np.array([0, 1, 4, 5, 0, 33])
    control, data = token_files.pack_each(values, counts)
    alone = [token_files.pack(v) for v in np.split(values, np.cumsum(counts)[:-1])]
    assert list(zip(control.to_pylist(), data.to_pylist())) == alone


def test_letters_of_any_case_and_marks_have_the_ids_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(MODEL)
    words = ["Word", "WORD.", "word", "word,.", "\u212aelvin", "\u0130", "ẞ", "ÀÉß!", "ª", "µ", "x÷y", "...", "a1", "Σ", "it's", "ÿ"]
    with open(MODEL, encoding="utf-8") as f:
        got = token_files.word_encoder(f.read())(pa.array([words, [], words[::-1]], pa.list_(pa.string())))
    want = [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert [x.tolist() for x in got] == [sum(want, []), [], sum(want[::-1], [])]


def test_token_files_hold_the_ids_of_the_tokenizer(spark, documents, tmp_path):
    texts = _texts()
    token_files.write_token_files(documents(texts), f"{tmp_path}/t", MODEL)
    tokenizer, start = Tokenizer.from_file(MODEL), 0
    got = token_files.token_positions(spark, f"{tmp_path}/t").orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for row, text in zip(got, texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_of_an_empty_table(spark, documents, tmp_path):
    token_files.write_token_files(documents(["x"]).limit(0), f"{tmp_path}/t", MODEL)
    assert token_files.token_positions(spark, f"{tmp_path}/t").count() == 0


def test_pieces_are_those_of_the_library_and_decode_to_the_text(documents):
    texts = _texts()
    library = SentencePieceProcessor(model_file=pieces.tokenizer_file())
    got = pieces.round_trip(documents(texts), pieces.tokenizer_file()).collect()
    assert len(got) == len(texts)
    for r in got:
        assert list(r.ids) == library.encode(texts[r.doc_id] or "")
        assert r.text == (texts[r.doc_id] or "")
    assert pieces.round_trip(documents(["x"]).limit(0), pieces.tokenizer_file()).count() == 0


def test_repeated_rows_are_encoded_each(spark, documents, tmp_path):
    rows = [(3, "one two"), (3, "one two"), (1, "x"), (3, "one"), (None, "y")]
    token_files.write_token_files(documents(rows), f"{tmp_path}/t", MODEL)
    found = sorted((r.start, r.doc_id, r.n_tokens) for r in token_files.token_positions(spark, f"{tmp_path}/t").collect())
    assert [i for _, i, _ in found] == [None, 1, 3, 3, 3]
    assert all(b[0] == a[0] + a[2] for a, b in zip(found, found[1:])) and found[0][0] == 0
    got = pieces.round_trip(documents(rows), pieces.tokenizer_file()).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((i or 0, t) for i, t in rows)


def test_word_table_stays_right_when_it_forgets():
    rng, asked = random.Random(4), []

    def encode(words):
        asked.extend(words)
        return [len(w) for w in words for _ in w], [len(w) for w in words]

    table = WordIds(encode, max_words=50)
    for _ in range(60):
        texts = [["often"] * rng.randrange(3) + [str(rng.randrange(10**6)) for _ in range(rng.randrange(9))] for _ in range(5)]
        for text, ids in zip(texts, table(pa.array(texts, pa.list_(pa.string())))):
            assert ids.tolist() == [len(w) for w in text for _ in w]
        assert len(table.number) <= 100
    assert asked.count("often") < 5
