"""Proposals for values that just miss their group map through case, spacing or spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerscope.functions.text import normalize_name
from careerscope.sources.tables import Tables
from careerscope.sources.workspace import written

LEAST_SIMILARITY = 0.85
# Texts that are 0.85 alike share over half of their character pairs; 16 bands of
# two hashes find such a pair with a probability of 0.99, an unrelated one seldom.
BANDS, ROWS = 16, 2
# Texts of up to so many characters are first looked up by all ways to leave out two of them.
CUT_LENGTH = 48
SPREAD = 16  # parts that the keys of a band are dealt to; a common ending puts many keys in one band


def spelling_bands(text: Column) -> Column:
    """MinHash bands of a text's pairs of neighbouring characters; texts spelt alike share at least one."""
    padded = F.concat(F.lit("\x02"), text, F.lit("\x03"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(padded) - 1), lambda i: F.substring(padded, i, F.lit(2)))

    def hashed(k: int):
        return lambda pair: F.xxhash64(F.lit(k), pair)

    least = [F.array_min(F.transform(pairs, hashed(k))) for k in range(BANDS * ROWS)]
    return F.array(*[F.xxhash64(F.lit(b), *least[b * ROWS:b * ROWS + ROWS]) for b in range(BANDS)])


def spelling_cuts(text: Column) -> Column:
    """Hashes of a text without any two of its characters, or one, or none; texts up to two edits apart share at least one."""
    length = F.length(text)

    def cut(t: Column, at: Column) -> Column:
        return F.concat(F.substring(t, F.lit(1), at - 1), F.substring(t, at + 1, length))

    once = F.transform(F.sequence(F.lit(1), length), lambda i: F.struct(i.alias("at"), cut(text, i).alias("left")))
    # The last position lies behind the end of what is left, so it cuts nothing more.
    twice = F.transform(once, lambda o: F.transform(F.sequence(o["at"], length), lambda j: F.xxhash64(cut(o["left"], j))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.flatten(twice)))


def _most_similar(values: DataFrame, keys: DataFrame, on: list[str], least: float, most_edits: int | None = None) -> DataFrame:
    """For each v its most similar k of those that share ``on``; pairs are judged where they meet."""
    longer, shorter = F.greatest(F.length("v_text"), F.length("k_text")), F.least(F.length("v_text"), F.length("k_text"))
    edits = F.levenshtein("v_text", "k_text")
    alike = values.join(keys, on).where(shorter >= F.floor(least * longer)).select(
        "v", "k", edits.alias("edits"), (1 - edits / longer).alias("similarity"))
    if most_edits is not None:
        alike = alike.where(F.col("edits") <= most_edits)
    best = alike.where(F.col("similarity") >= least).groupBy("v").agg(
        F.min(F.struct((-F.col("similarity")).alias("far"), "k")).alias("best"))
    return best.select(F.col("v").alias("raw_value"), F.col("best.k").alias("proposed_key"),
                       (-F.col("best.far")).alias("similarity"))


def near_keys(values: DataFrame, keys: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """(raw_value, proposed_key, similarity): for each value the most similar key, at ``least`` so.

    Case, outer spaces and runs of white space do not count.  Similarity is one
    less the edits between two texts, by the length of the longer.  Of keys that
    tie the first in order wins; values without such a key are left out.  Keys up
    to two edits away are found exactly and by few comparisons; only values
    without one, and long ones, are compared with all keys that share a band.
    """
    def texts(df: DataFrame, name: str) -> DataFrame:
        text = normalize_name(F.col(df.columns[0]))
        return df.select(F.col(df.columns[0]).alias(name), text.alias(f"{name}_text")).distinct().where(
            f"{name}_text is not null")

    def marked(df: DataFrame, name: str, marks, as_name: str) -> DataFrame:
        # Few bytes but much work: by size alone Spark would put all texts in one task.
        tasks = 4 * df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(tasks, f"{name}_text").select("*", F.explode(marks(F.col(f"{name}_text"))).alias(as_name))

    v, k = texts(values, "v"), texts(keys, "k")
    # Some texts three or four edits apart share a cut too, but not all: they are left to the bands.
    close = written(_most_similar(marked(v.where(F.length("v_text") <= CUT_LENGTH), "v", spelling_cuts, "cut"),
                                  marked(k.where(F.length("k_text") <= CUT_LENGTH + 2), "k", spelling_cuts, "cut"),
                                  ["cut"], least, most_edits=2), "close_keys")
    rest = v.join(close.select(F.col("raw_value").alias("v")), "v", "left_anti")
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    far = _most_similar(marked(rest, "v", spelling_bands, "band").select("*", parts),
                        marked(k, "k", spelling_bands, "band").withColumn("part", F.pmod(F.xxhash64("k"), F.lit(SPREAD)).cast("int")),
                        ["band", "part"], least)
    return close.unionByName(far)


def lookup_fixes(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Proposals for the values in the only column of ``rows`` that ``groups`` (key, occupation_group) does not map."""
    value, key = rows.columns[0], groups.columns[0]
    counted = rows.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("raw_value")).agg(
        F.count("*").alias("affected_rows"))
    unmapped = written(counted.join(groups.select(F.col(key).alias("raw_value")), "raw_value", "left_anti"), "unmapped")
    mapped = groups.groupBy(F.col(key).alias("proposed_key")).agg(
        F.array_sort(F.collect_set("occupation_group")).alias("occupation_groups"))
    return near_keys(unmapped.select("raw_value"), groups.select(key)).join(mapped, "proposed_key").join(unmapped, "raw_value").select(
        "raw_value", "proposed_key", "similarity", "occupation_groups", "affected_rows")


def propose_lookup_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Proposals for all three maps of ``folder``."""
    t = Tables(spark, folder)
    parts = [lookup_fixes(rows, groups).select(F.lit(name).alias("lookup_type"), "*") for name, rows, groups in (
        ("CATEGORY", t.job_listings.select("category"), t.category_groups),
        ("INDUSTRY", t.warn_events.select("industry"), t.industry_groups),
        ("OCCUPATION_TITLE", t.employment_projections.select("occupation_title"), t.title_groups))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
