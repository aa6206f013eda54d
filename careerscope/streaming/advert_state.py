"""What a stream of job pages must remember, in Spark's state store.

Two keyed states carry what earlier batches of pages mean for a new one.  They
hold ids and places; the adverts themselves stay in the table of parsed pages:

* each area of a run knows, for its sequences of pages (one per category), the
  first empty page and which adverts came from the pages before it.  An empty
  page that lands after later pages takes their adverts back;
* each advert of a run knows all places where it was offered.  The first one in
  order of the search counts, however late its page lands, and the next one
  steps in if it is taken back.

The states of a run date end when pages of a run ``OPEN_DAYS`` days later have
landed.  Pages of such an old run are left out; load them with a batch load.
"""

from __future__ import annotations

import json
from calendar import timegm
from collections.abc import Iterable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from careerscope.sources.pages import ADVERT, advert_count, parse_advert_page

OPEN_DAYS = 14
PLACE = ["category_pos", "search_area", "page", "pos"]  # the order in which a run's adverts are taken
# ``kept`` is false where the offer is taken back.
OFFERS = ("run_date date, job_id string, category_pos int, search_area string, page int, pos int, page_id bigint, "
          "kept boolean")
_HELD = ["sequence", "category_pos", "search_area", "page", "page_id", "job_ids"]
PAGE_IDS = (T.StructType().add("run_date", "date").add("sequence", "string").add("category_pos", "integer").add("search_area", "string")
            .add("page", "integer").add("page_id", "long").add("job_ids", T.ArrayType(T.StringType())))
PARSED_PAGES = T.StructType([*PAGE_IDS.fields, T.StructField("adverts", T.ArrayType(ADVERT))])
_STATE = "remembered string"


def page_offers(pages: DataFrame) -> DataFrame:
    """One row per page that was fetched: the ids and the adverts in their order; NULL on an empty page.

    An advert without an id or a title has no id here.
    """
    parsed = pages.where("status = 200").withColumn("found", parse_advert_page(F.col("body"))).withColumn(
        "found", F.when(advert_count(F.col("found")) > 0, F.col("found")))
    return parsed.select(
        "run_date", F.col("category").alias("sequence"), "category_pos", "search_area", "page", "page_id",
        F.transform("found", lambda a: F.when((a.id != "") & (a.title != ""), a.id)).alias("job_ids"),
        F.col("found").alias("adverts"))


def _remembered(state: GroupState) -> dict:
    return json.loads(state.get[0]) if state.exists else {}


def _remember(state: GroupState, value: dict, run_date: date) -> None:
    state.update((json.dumps(value),))
    end = 1000 * timegm(run_date.timetuple())
    state.setTimeoutTimestamp(max(end, state.getCurrentWatermarkMs()) + 1)


def _until_late(rows: DataFrame, days: int) -> DataFrame:
    return rows.withColumn("day", F.col("run_date").cast("timestamp")).withWatermark("day", f"{days} days")


def _rows(frames: Iterable[pd.DataFrame]) -> list[dict]:
    return [r for f in frames for r in f.astype(object).where(f.notna(), None).to_dict("records")]


def offers_before_stop(pages: DataFrame, days: int = OPEN_DAYS) -> DataFrame:
    """The offers of ``pages`` (PAGE_IDS) up to their sequence's first empty one; one that is taken back comes again.

    Python is called for the pages of a run in one area and is handed ids only.
    """
    def follow(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known, rows = _remembered(state), _rows(frames)
        stops, held, new = dict(known.get("stops", [])), known.get("pages", []), {}
        for r in rows:
            if r["job_ids"] is None:
                stops[r["sequence"]] = min(r["page"], stops.get(r["sequence"], r["page"]))

        def counts(p: dict) -> bool:
            return p["sequence"] not in stops or p["page"] <= stops[p["sequence"]]

        landed = {(p["sequence"], p["page_id"]) for p in held}
        for r in rows:
            page = r["sequence"], r["page_id"]
            if r["job_ids"] is not None and counts(r) and page not in landed:
                ids = r["job_ids"] = list(r["job_ids"])
                for p in new.setdefault(page, []):  # a page may land twice; each place counts once
                    p["job_ids"] = [None if i and n < len(ids) and ids[n] else i for n, i in enumerate(p["job_ids"])]
                new[page].append(r)
        used = [p for copies in new.values() for p in copies if any(p["job_ids"])]
        out = [p | {"run_date": key[0], "kept": False} for p in held if not counts(p)] + [p | {"kept": True} for p in used]
        held = [p for p in held if counts(p)] + [{c: p[c] for c in _HELD} for p in used]
        _remember(state, {"pages": held, "stops": list(stops.items())}, key[0])
        if out:
            yield pd.DataFrame(out)[["run_date", *_HELD, "kept"]]

    kept = _until_late(pages, days).groupBy("run_date", "search_area").applyInPandasWithState(
        follow, T.StructType([*PAGE_IDS.fields, T.StructField("kept", T.BooleanType())]), _STATE, "update",
        GroupStateTimeout.EventTimeTimeout)
    return kept.select("*", F.posexplode("job_ids").alias("pos", "job_id")).where("job_id is not null").select(
        [c.split()[0] for c in OFFERS.split(", ")])


def _place() -> Column:
    return F.struct(*PLACE, "page_id").alias("place")


def chosen_offers(offers: DataFrame, days: int = OPEN_DAYS) -> DataFrame:
    """(run_date, job_id, place) for each advert with new offers: where its first one is now; NULL if none is left.

    Adverts are many and have few offers each, so their state is an aggregate
    of Spark's own, without a Python call per advert.
    """
    held = _until_late(offers, days).groupBy("day", "run_date", "job_id").agg(
        F.collect_set(F.struct(_place(), "kept")).alias("held"))
    kept, taken_back = (F.transform(F.filter("held", which), lambda o: o.place)
                        for which in (lambda o: o.kept, lambda o: ~o.kept))
    return held.select("run_date", "job_id", F.array_min(F.array_except(kept, taken_back)).alias("place"))


def adverts_at(chosen: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """The advert ``a`` at the place of each ``chosen`` offer, with the category requested; a page may have landed twice."""
    key = ["run_date", "job_id", "place"]
    offered = parsed_pages.select("*", F.posexplode("adverts").alias("pos", "a")).select(
        "run_date", F.col("a.id").alias("job_id"), _place(), F.struct("a", F.col("sequence").alias("category")).alias("o"))
    # Grouped by what was joined by, so the adverts are shuffled once.
    return offered.join(chosen.where("place is not null"), key).groupBy(*key).agg(F.min("o").alias("o")).select("run_date", "o.*")
