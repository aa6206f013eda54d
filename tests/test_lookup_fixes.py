import random

from careerscope.functions.text import normalize_name
from careerscope.plans.lookup_fixes import lookup_fixes, propose_lookup_fixes, spelling_cuts
from careerscope.sources.tables import Tables
from pyspark.sql import functions as F


def _all_pairs(rows, groups):
    """The best key of each unmapped value by comparing all pairs."""
    v = rows.toDF("v").where("v is not null").distinct().join(groups.select(F.col(groups.columns[0]).alias("v")), "v", "left_anti")
    k = groups.select(F.col(groups.columns[0]).alias("k")).distinct()
    a, b = normalize_name(F.col("v")), normalize_name(F.col("k"))
    best = {}
    for r in v.crossJoin(k).select("v", "k", (1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))).alias("s")).where(
            "s >= 0.85").collect():
        best[r.v] = min(best.get(r.v, (0, "")), (-r.s, r.k))
    return {v: (k, -s) for v, (s, k) in best.items()}


def test_planted_variants_are_found(spark):
    # Made up for the test: keys with one to three slips, in case, spaces and letters.
    rng = random.Random(8)
    keys = sorted({" ".join("".join(rng.choice("abcdefghinorst") for _ in range(rng.randrange(3, 9)))
                            for _ in range(rng.randrange(1, 4))) for _ in range(400)})
    values = []
    for k in keys:
        v = list(k)
        for _ in range(rng.randrange(0, 4)):
            at = rng.randrange(len(v))
            v[at] = rng.choice(["", "x", v[at].upper(), v[at] + "e", "  "])
        values.append(" " + "".join(v))
    rows = spark.createDataFrame([(v,) for v in [*values, *values[:50], None, "", "nothing like it at all"]], "value string")
    groups = spark.createDataFrame([(k, g) for k in keys for g in ("b", "a", "b")], "name string, occupation_group string")
    found = {r.raw_value: r for r in lookup_fixes(rows, groups).collect()}
    wanted = _all_pairs(rows, groups)
    assert set(found) <= set(wanted) and len(wanted) > 150
    right = [v for v, (k, s) in wanted.items() if v in found and (found[v].proposed_key, found[v].similarity) == (k, s)]
    assert len(right) >= 0.95 * len(wanted)
    assert {v for v, (_, s) in wanted.items() if s == 1} <= set(right)
    assert all(r.occupation_groups == ["a", "b"] and r.affected_rows == [*values, *values[:50]].count(v) for v, r in found.items())


def test_two_edits_leave_a_common_cut_and_a_common_ending_none(spark):
    # Made up for the test: many names with one ending.
    pairs = [("gorbaker planners", "gorbaker planners"), ("gorbaker planners", "orbaker planers"),
             ("gorbaker planners", "gxrbaker plannxrs"), ("gorbaker planners", "xgorbaker plannersx"),
             ("gorbaker planners", "gorbaker plannexrz"), ("gorbaker planners", "tilmeson planners")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    shared = rows.select("b", F.arrays_overlap(spelling_cuts(F.col("a")), spelling_cuts(F.col("b"))).alias("s")).collect()
    assert [r.s for r in shared] == [True] * 5 + [False]


def test_a_key_three_edits_away_does_not_hide_a_better_one(spark):
    rows = spark.createDataFrame([("Ovrashalgil Operators",)], "value string")
    groups = spark.createDataFrame([("Jovahalgil Operators", "a"), ("Calrashalgil Operators", "a")],
                                   "name string, occupation_group string")
    assert [r.proposed_key for r in lookup_fixes(rows, groups).collect()] == ["Calrashalgil Operators"]


def test_proposals_for_the_tables(spark, sf001):
    t = Tables(spark, sf001)
    found = {(r.lookup_type, r.raw_value): r.proposed_key for r in propose_lookup_fixes(spark, sf001).collect()}
    wanted = {("OCCUPATION_TITLE", v): k for v, (k, _) in _all_pairs(t.employment_projections.select("occupation_title"), t.title_groups).items()}
    wanted |= {("INDUSTRY", v): k for v, (k, _) in _all_pairs(t.warn_events.select("industry"), t.industry_groups).items()}
    wanted |= {("CATEGORY", v): k for v, (k, _) in _all_pairs(t.job_listings.select("category"), t.category_groups).items()}
    assert found.keys() <= wanted.keys() and wanted
    assert sum(found.get(v) == k for v, k in wanted.items()) >= 0.9 * len(wanted)
