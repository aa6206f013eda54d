"""Token ids in small binary files: frequent tokens take one byte.

Ids are ranked by how often they occur in the corpus and the ranks written in
byte-aligned variable length: 1 to 4 bytes each, low byte first, in one run,
and their lengths apart as 2 bits each in control bytes.  A reader looks up
each control byte in a table of four lengths and gathers all values at once
with numpy.

A token file is a Parquet folder whose rows are documents in ascending order
of doc_id: part (the order of the files), doc_id, n_tokens, control, data.
The ids by rank lie beside it.  Spark writes and reads the files, so they can
be in any store it reaches, and a lost task writes its file again.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from careerscope.llm.arrow import ragged, slices, strings
from careerscope.llm.word_ids import WordIds
from careerscope.llm.worker_models import one_at_a_time
from careerscope.sources.workspace import new_run_dir, written

END_ID = 2
# Lengths of the four values that each control byte stands for.
LENGTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1)
# Letters that normalisation lower-cases and leaves otherwise as they are.
_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Marks that the tokenizer parts from the letters before them, as one piece.
_MARKS = ".,:;!?*$%&#|"


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) of non-negative values below 2**32."""
    control, data = pack_each(values, np.array([len(values)]))
    return control[0].as_py(), data[0].as_py()


def pack_each(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """(control, data) of each run of ``counts`` values."""
    values = values.astype("<u4")
    lengths = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    controls = np.concatenate([[0], np.cumsum(-(-counts // 4))])
    codes = np.zeros(4 * controls[-1], np.uint8)
    codes[ragged(4 * controls[:-1], counts)] = lengths - 1
    a, b, c, d = codes.reshape(-1, 4).T
    kept = np.arange(4) < lengths[:, None]
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
    return (_cut(a | b << 2 | c << 4 | d << 6, controls), _cut(values.view(np.uint8).reshape(-1, 4)[kept], ends))


def _cut(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes between neighbouring ``ends``, one value each."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values that :func:`pack` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out.ravel()[ragged(np.arange(count) * 4, lengths)] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def _encode_each(encode: Callable[[str], list[int]], parts: list[str]) -> tuple[list[int], list[int]]:
    ids, lengths = [], []
    for part in parts:
        new = encode(part)
        ids += new
        lengths.append(len(new))
    return ids, lengths


@one_at_a_time
def word_encoder(definition: str) -> WordIds:
    """An encoder of white-space separated words; a worker keeps it, with the words it knows, from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(definition)
    byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
    bytes_as_letters = {n: byte_level.pre_tokenize_str(chr(n))[0][0] for n in range(0xDF, 0x100)}

    def letters(part: str) -> list[int]:  # one piece for the library's model, which its normaliser would not change
        return [t.id for t in tokenizer.model.tokenize(part if part.isascii() else part.translate(bytes_as_letters))]

    def other(part: str) -> list[int]:
        return tokenizer.encode(part, add_special_tokens=False).ids

    known = [WordIds(partial(_encode_each, one)) for one in (letters, other)]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letters and the marks after them are looked up apart; any other word as a whole."""
        whole = pa.array(words, pa.string())
        before = pc.utf8_rtrim(whole, _MARKS)
        plain = pc.match_substring_regex(before, _LETTERS)
        marks = pc.subtract(pc.binary_length(whole), pc.binary_length(before)).to_numpy()
        is_plain = plain.to_numpy(zero_copy_only=False)
        rest = np.flatnonzero(~is_plain | (marks > 0))
        others = [words[n][-k:] if k else words[n] for n, k in zip(rest.tolist(), np.where(is_plain, marks, 0)[rest].tolist())]
        starts, lengths = np.zeros((2, len(words), 2), np.int64)  # a word has two parts at most
        found = pc.utf8_lower(before.filter(plain)), pa.array(others, pa.string())
        for n, (table, parts, rows) in enumerate(zip(known, found, (is_plain, rest))):
            parts = parts.dictionary_encode()
            at = table.known(strings(parts.dictionary))[parts.indices.to_numpy()]
            starts[rows, n], lengths[rows, n] = table.starts[at] + n * len(known[0].ids), table.lengths[at]
        ids = np.concatenate([table.ids for table in known])
        return ids[ragged(starts.ravel(), lengths.ravel())], lengths.sum(axis=1)

    return WordIds(encode)


def encoded(documents: DataFrame, tokenizer_file: str, end_id: int = END_ID, width: str = "<u4") -> DataFrame:
    """(doc_id, ids): the token ids of each whole text, then ``end_id``, as little-endian unsigned numbers of ``width``.

    The tokenizer must split at white space; NULL and empty texts give the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition)
        for b in slices(batches, "text", 4 << 20):
            words = pc.ascii_split_whitespace(pc.fill_null(b.column("text"), ""))
            ids = [np.append(x, end_id).astype(width).tobytes() for x in encode(words)]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def ids_by_rank(ids: DataFrame, width: str = "<u4") -> np.ndarray:
    """All ids of the column ``ids`` of :func:`encoded`, most frequent first, ties by id; as many as the vocabulary at most."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for b in slices(batches, "ids"):  # counted together: each count is as long as the vocabulary
            new = np.bincount(np.frombuffer(b"".join(b.column("ids").to_pylist()), width))
            if len(new) > len(counts):
                counts, new = new, counts
            counts[:len(new)] += new
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    ranked = ids.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([r.id for r in ranked.orderBy(F.desc("n"), "id").collect()], np.uint32)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``documents`` and write ``path``/tokens and ``path``/ranks.

    Rows without doc_id come first; rows that repeat a doc_id stay, side by side.
    """
    spark = documents.sparkSession
    # Two bytes an id are enough for most vocabularies.
    width = "<u2" if max(Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
    plain = written(encoded(documents, tokenizer_file, end_id, width), "token-ids")
    order = ids_by_rank(plain, width)
    rank = np.zeros(int(order.max(initial=0)) + 1, np.uint32)
    rank[order] = np.arange(len(order))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "ids"):
            counts = pc.binary_length(b.column("ids")).to_numpy().astype(np.int64) // np.dtype(width).itemsize
            ids = np.frombuffer(b"".join(b.column("ids").to_pylist()), width)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(counts), *pack_each(rank[ids], counts)],
                                             ["doc_id", "n_tokens", "control", "data"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    # Sorted before they are packed: finding the ranges reads the rows once more.
    ordered = plain.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.length("ids"))
    packed = ordered.mapInArrow(run, f"doc_id {kind}, n_tokens bigint, control binary, data binary")
    packed.select(F.spark_partition_id().alias("part"), "*").write.parquet(f"{path}/tokens")
    ranks = [(i, int(x)) for i, x in enumerate(order)]
    spark.createDataFrame(ranks, "rank bigint, id bigint").coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(part, doc_id, n_tokens, ids) from the files of :func:`write_token_files`; ``ids`` as in :func:`encoded`."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    order = np.array([r.id for r in ranks], "<u4")
    files = spark.read.parquet(f"{path}/tokens")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = zip(*(b.column(c).to_pylist() for c in ("control", "data", "n_tokens")))
            ids = pa.array([order[unpack(*r)].tobytes() for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(b.column, ("part", "doc_id", "n_tokens")), ids],
                                             ["part", "doc_id", "n_tokens", "ids"])

    kind = files.schema["doc_id"].dataType.simpleString()
    return files.mapInArrow(run, f"part int, doc_id {kind}, n_tokens bigint, ids binary")


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): where each document starts in the ids of all, and a checksum of its ids.

    The ids are decoded for the checksums; the places follow from the stored numbers of tokens.
    """
    narrow = read_token_files(spark, path).select("part", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    parts = spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = Window.partitionBy("part").orderBy("doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    return narrow.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(
        parts, "part").select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def write_and_locate_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents of ``folder`` and return where each one lies, as read back."""
    path = new_run_dir(spark, "tokens")
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, model)
    return token_positions(spark, path)
