"""Grouping by links: occupations sharing job titles, and reposted adverts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerscope.functions.text import normalize_name, strip_ws
from careerscope.operators.components import bipartite_components, chain_intervals
from careerscope.sources.tables import Tables


def occupation_alias_components_df(projections: DataFrame) -> DataFrame:
    """Occupation codes linked by a shared (normalised) job title, transitively."""
    codes = projections.where(F.col("occupation_code").isNotNull()).select("occupation_code").distinct()
    links = projections.select("occupation_code", normalize_name(F.col("job_title")).alias("title_key")).where(
        F.col("occupation_code").isNotNull() & F.col("title_key").isNotNull())
    comp = bipartite_components(codes, links, "occupation_code", "title_key")
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select("occupation_code", "component_id", "component_size")


def advert_repost_groups_df(jobs: DataFrame, gap_days: int = 7) -> DataFrame:
    """Adverts with the same employer, title and place whose listing spans chain within ``gap_days``.

    The signature is taken from each advert's first listing; its parts are
    trimmed and case-folded, and NULL is a value of its own.
    """
    parts = ("company", "job_title", "state", "city")
    spans = jobs.groupBy("job_id").agg(
        F.min("load_date").alias("span_start"), F.max("load_date").alias("span_end"),
        F.min_by(F.struct(*parts), "load_date").alias("s"))
    spans = spans.select("job_id", "span_start", "span_end",
                         *[F.lower(strip_ws(F.col(f"s.{c}"))).alias(f"sig_{c}") for c in parts])
    return chain_intervals(spans, [f"sig_{c}" for c in parts], "span_start", "span_end", gap_days, "job_id")


def occupation_alias_components(spark: SparkSession, folder: str) -> DataFrame:
    return occupation_alias_components_df(Tables(spark, folder).employment_projections)


def advert_repost_groups(spark: SparkSession, folder: str) -> DataFrame:
    return advert_repost_groups_df(Tables(spark, folder).job_listings)
