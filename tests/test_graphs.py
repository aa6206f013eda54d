"""Components against union-find, and sketches against exact answers."""

import os

import duckdb
from pyspark.sql import functions as F

from careerscope.plans import graphs, sketches


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: (min(m), len(m)) for m in comp.values() for n in m}


def test_occupation_components(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = {r.occupation_code: (r.component_id, r.component_size)
           for r in graphs.occupation_alias_components(spark, folder).collect()}
    rows = duckdb.sql(f"SELECT occupation_code, job_title FROM '{folder}/employment_projections.parquet'"
                      " WHERE occupation_code IS NOT NULL").fetchall()
    by_title = {}
    for code, title in rows:
        key = " ".join(title.split()).lower() if title else ""
        if key:
            by_title.setdefault(key, []).append(code)
    pairs = [(codes[0], c) for codes in by_title.values() for c in codes[1:]]
    assert got == _union_find(pairs, {c for c, _ in rows})


def test_repost_groups(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.job_id: (r.group_id, r.group_size) for r in graphs.advert_repost_groups(spark, folder).collect()}
    spans = duckdb.sql(f"""
        SELECT job_id, min(load_date), max(load_date),
               arg_min([lower(trim(company)), lower(trim(job_title)), lower(trim(state)), lower(trim(city))],
                       load_date)
        FROM '{folder}/job_listings.parquet' GROUP BY job_id""").fetchall()
    pairs = []
    for i, (a, s1, e1, g1) in enumerate(spans):
        for b, s2, e2, g2 in spans[i + 1:]:
            if g1 == g2 and (s2 - e1).days <= 7 and (s1 - e2).days <= 7:
                pairs.append((a, b))
    assert got == _union_find(pairs, [s[0] for s in spans])


def test_heavy_hitters_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = {r.company: r.share_estimate for r in sketches.approx_top_employers(spark, folder).collect()}
    exact = dict(duckdb.sql(f"SELECT company, count(*) / sum(count(*)) OVER () FROM "
                            f"'{folder}/job_listings.parquet' GROUP BY company").fetchall())
    assert all(share >= 0.009 for c, share in exact.items() if c in got)
    assert {c for c, s in exact.items() if s >= 0.01} <= set(got)
    assert all(abs(got[c] - exact[c]) <= 0.001 for c in got)


def test_quartile_and_distinct_sketches(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    jobs = spark.read.parquet(f"{folder}/job_listings.parquet")
    q = sketches.approx_salary_quartiles_by_category_df(jobs).collect()
    for r in q:
        vals = sorted(x.salary_avg for x in jobs.where((F.col("category") == r.category)
                                                       & F.col("salary_avg").isNotNull()).collect())
        for p, v in ((0.25, r.q1_salary), (0.5, r.median_salary), (0.75, r.q3_salary)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - p * r.job_count) for k in ranks) <= 0.01 * r.job_count + 1
    est = sketches.approx_distinct_companies_by_state_df(jobs).collect()
    exact = {s: (c, a) for s, c, a in duckdb.sql(
        f"SELECT state, count(DISTINCT company), count(DISTINCT job_id) FROM '{folder}/job_listings.parquet'"
        " WHERE state IS NOT NULL GROUP BY state").fetchall()}
    for r in est:
        c, a = exact[r.state]
        assert abs(r.companies_estimate - c) <= 0.15 * c and abs(r.adverts_estimate - a) <= 0.15 * a
