"""Quality rules: counts of each text, base limits, and outliers among texts of one language and source.

The counts are turned into a vector of shares.  For each language and source
the centre and spread of these vectors are estimated by minimum covariance
determinant, from the three quarters of its texts that lie closest together,
so odd texts do not blur what is usual.  The search has several starts; after
``TRIALS`` steps the one with the least determinant goes on.  A text is
rejected if its Mahalanobis distance from the centre is beyond ``CUTOFF``.

Each concentration step is one pass over narrow rows.  Distances are counted
in fine bins with the sums that the next centre and spread need, so a group of
any size shrinks to its bins before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerscope.llm.arrow import utf8
from careerscope.sources.workspace import written

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The vector: mean word length, symbols and repeated lines per word, share of repeated words (all transformed).
FEATURES = 4
# Least standard deviation of each; most texts have no symbols or repeats at all.
FLOOR = np.array([0.05, 0.25, 0.1, 0.15])
CORE = 0.75         # share of texts the estimate rests on
CONSISTENCY = 1.49  # makes their spread that of all texts, if these are normal: CORE over the share of chi-square(6) below the CORE quantile of chi-square(4)
CUTOFF = 40.0       # squared distance; normal texts pass it once in about 20 million
STEPS = 8
TRIALS = 3
MIN_TEXTS = 40      # sources with fewer are judged together, by language

_NOT_A_START = bytes([9, 10, 11, 12, 13, 32, *range(0x80, 0xC0)])  # white space and bytes within a character
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The ``COUNTS`` of a UTF-8 text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeated = 0
    if len(words) >= 3:
        h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        windows = h[:-2] * _MIX[0] + h[1:-1] * _MIX[1] + h[2:] * _MIX[2]
        _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
        twice, hit = count[which] > 1, np.zeros(len(words), bool)
        for i in range(3):
            hit[i:len(words) - 2 + i] |= twice
        repeated = int(hit.sum())
    return (len(words), len(text.translate(None, _NOT_A_START)), len(text) - len(text.translate(None, b"#*$%&|<>")),
            len(lines) - len(set(lines)), repeated)


def _counted(documents: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = np.array([text_counts(t) for t in utf8(b, "text")], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*map(b.column, ("doc_id", "cell")), *map(pa.array, counts.T)],
                                             ["doc_id", "cell", *COUNTS])

    kind = documents.schema["doc_id"].dataType.simpleString()
    cell = F.to_json(F.struct("lang", "source")).alias("cell")
    return documents.select("doc_id", cell, "text").mapInArrow(
        run, f"doc_id {kind}, cell string, " + ", ".join(f"{c} bigint" for c in COUNTS))


def _vector() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [F.log(F.greatest("word_chars", F.lit(1)) / words).alias("x0"),
            F.log1p(20 * F.col("n_symbols") / words).alias("x1"),
            F.sqrt(F.col("n_dup_lines") / words).alias("x2"),
            F.sqrt(F.col("n_repeat_words") / words).alias("x3")]


def _distance() -> Column:
    """Squared Mahalanobis distance of x0.. from ``centre`` under ``inverse``, the inverse spread by rows."""
    d = [F.col(f"x{i}") - F.col("centre")[i] for i in range(FEATURES)]
    return sum((d[i] * d[j] * F.col("inverse")[i * FEATURES + j] for i in range(FEATURES) for j in range(FEATURES)),
               F.lit(0.0))


_ESTIMATE = "cell string, start int, centre array<double>, inverse array<double>, determinant double"
_PAIRS = [(i, j) for i in range(FEATURES) for j in range(i, FEATURES)]


def _closest(bins: pd.DataFrame) -> pd.DataFrame:
    """Centre and spread of the closest ``CORE`` of a cell's texts from one start, from its bins of distance."""
    bins = bins.sort_values("bin")
    n = bins["n"].to_numpy(float)
    wanted = np.ceil(CORE * n.sum())
    share = np.clip((wanted - (np.cumsum(n) - n)) / n, 0, 1)  # the last bin counts in part
    sums = {c: float((bins[c].to_numpy() * share).sum()) / wanted for c in bins if c[0] == "s"}
    centre = np.array([sums[f"s{i}"] for i in range(FEATURES)])
    spread = np.zeros((FEATURES, FEATURES))
    for i, j in _PAIRS:
        spread[i, j] = spread[j, i] = sums[f"s{i}{j}"] - centre[i] * centre[j]
    spread = CONSISTENCY * spread + np.diag(FLOOR ** 2)
    return pd.DataFrame({"cell": [bins["cell"].iloc[0]], "start": [bins["start"].iloc[0]], "centre": [centre.tolist()],
                         "inverse": [np.linalg.inv(spread).ravel().tolist()], "determinant": [np.linalg.det(spread)]})


def _starts(vectors: DataFrame) -> DataFrame:
    """(cell, start, centre, inverse): where the search begins in each cell.

    That is at the medians, with the least spread and with that of the middle
    half, and at the means with the spread of all texts.
    """
    each = range(FEATURES)
    middle = vectors.groupBy("cell").agg(*[
        a for i in each for a in (F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}"),
                                  F.avg(f"x{i}").alias(f"m{i}"), F.stddev_pop(f"x{i}").alias(f"d{i}"))])

    def start(centre: list[Column], deviation: list[Column]) -> Column:
        inverse = [F.pow(F.greatest(deviation[i], F.lit(float(FLOOR[i]))), F.lit(-2.0)) if i == j else F.lit(0.0)
                   for i in each for j in each]
        return F.struct(F.array(*centre).alias("centre"), F.array(*inverse).alias("inverse"))

    medians = [F.col(f"q{i}")[1] for i in each]
    return middle.select("cell", F.posexplode(F.array(
        start(medians, [F.lit(0.0)] * FEATURES),
        start(medians, [(F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35 for i in each]),
        start([F.col(f"m{i}") for i in each], [F.col(f"d{i}") for i in each]))).alias("start", "s")).select("cell", "start", "s.*")


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """(cell, centre, inverse) for each cell of ``vectors`` (cell, x0..)."""
    found = written(_starts(vectors), "estimates")
    sums = [F.sum(f"x{i}").alias(f"s{i}") for i in range(FEATURES)]
    sums += [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in _PAIRS]
    for step in range(1, STEPS + 1):
        near = vectors.join(found, "cell").withColumn("bin", F.floor(8 * F.log2(_distance() + 0.01)))
        bins = near.groupBy("cell", "start", "bin").agg(F.count("*").alias("n"), *sums)
        found = bins.groupBy("cell", "start").applyInPandas(_closest, _ESTIMATE)
        if step == TRIALS:
            least = F.min_by(F.struct("start", "centre", "inverse"), F.struct("determinant", "start"))
            found = found.groupBy("cell").agg(least.alias("s")).select("cell", "s.*")
        found = written(found, "estimates")
    return found.select("cell", "centre", "inverse")


def judge_quality(documents: DataFrame) -> DataFrame:
    """(doc_id, COUNTS, base_failed, distance, kept) for each row of ``documents`` (doc_id, text, lang, source).

    A text fails the base limits with under ``MIN_WORDS`` words or with over
    ``MAX_REPEAT_PERCENT`` of them in three-word runs that occur twice; NULL
    and empty texts have no words and fail.  The usual is learnt from the
    others.  NULL is a language or source of its own.  The small sources of
    a language are judged together, however few texts they have.  ``distance``
    is NULL where all texts of such a group fail the base limits.  Repeated
    rows are judged each.
    """
    counted = written(_counted(documents), "counts").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    sizes = counted.where("not base_failed").groupBy("cell").agg(F.count("*").alias("n"))
    alone = sizes.where(F.col("n") >= MIN_TEXTS).select("cell", F.lit(True).alias("alone"))
    language = F.concat(F.lit("small sources: "), F.coalesce(F.get_json_object("cell", "$.lang"), F.lit("")))
    counted = counted.join(alone, "cell", "left").withColumn("cell", F.when(F.col("alone"), F.col("cell")).otherwise(language))
    estimates = robust_estimates(counted.where("not base_failed").select("cell", *_vector()))
    judged = counted.select("*", *_vector()).join(estimates, "cell", "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(False))
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "distance")


def find_quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of ``folder``."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
