"""URL filter: hand-kept rules first, then a model of what unwanted addresses look like.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerscope.llm.main_text import url_host

ALLOW, BLOCK = "allow", "block"

# (host, start of the path, verdict); a rule holds for the host and its subdomains.
RULES = [("org", "/", ALLOW), ("example.org", "/es/", BLOCK), ("example.org", "/en/1", BLOCK),
         ("com", "/fr/", ALLOW), ("com", "/de/", BLOCK)]

# Made-up hosts and paths of kinds that a text corpus does and does not want.
WANTED_HOSTS = """
www.daily-herald.example blog.gardening.example m.recipes.example university.example www.cityhall.example
history-museum.example docs.library.example forum.cyclists.example weather.example books.example www.theatre.example
science.example blog.travelnotes.example radio.example m.football.example encyclopedia.example thesis.example
www.other.example northern.example blog.station.example the-mountain.example m.anthology.example
www.health-advice.example openlectures.example www.trainlines.example m.ontario.example parliament.example
blog.photography.example chess.example thinking.example national-statistics.example painting.example m.geology.example
erosion.example www.weather-station.example blog.mathematics.example m.heritage.example www.northshore.example
the-tribune.example blog.another-thought.example m.hathaway.example www.thatcher.example"""
UNWANTED_HOSTS = """
www.casino-royal.example best-casino.example poker-bonus.example m.free-spins.example win-jackpot.example
online-bets.example sports-betting.example free-bets-now.example cheap-meds.example discount-pills.example
www.pills-online.example cheap-watches.example adult-videos.example xxx-cams.example www.adult-dating.example
hot-adult-chat.example ads-server.example track-ads.example m.ad-tracker.example click-track.example spam-links.example
blog.link-farm.example www.spam-blog.example seo-farm.example payday-loans.example fast-cash.example
blog.replica-bags.example free-money.example m.casino-slots.example"""
PLAIN_PATHS = "/ /en/12 /fr/3407.html /de/998/ /es/5561 /news/2024/budget-vote /index.html /about /en/7810 /a/66"
UNWANTED_PATHS = "/casino/bonus /buy-cheap-pills /free-bets /adult/videos /ads/click /win-cash-now /slots/jackpot"

_GRAMS = "flatten(transform(array(3, 4, 5), n -> transform(sequence(1, greatest(length({0}) - n + 1, 1)), " \
         "i -> concat('{1}', substring({0}, i, n)))))"


def url_path(url: Column) -> Column:
    """The path of a URL, after the host up to ``?``, ``#`` or the end; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, NULL if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for site, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        name = F.when(fits, F.lit(site + start)).otherwise(name)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """A model from a small table (url, unwanted 0 or 1)."""
    grams = SQLTransformer(statement=f"SELECT *, concat({_GRAMS.format('host', 'h')}, {_GRAMS.format('path', 'p')}) "
                                     "AS grams FROM __THIS__")
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 16, binary=True)
    regression = LogisticRegression(labelCol="unwanted", regParam=0.01, maxIter=50, predictionCol="blocked")
    rows = labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "unwanted")
    return Pipeline(stages=[grams, hashed, regression]).fit(rows.coalesce(1))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages``.

    The verdict is the rule's, or the model's where no rule fits.  A NULL
    URL or one without ``://`` has an empty host and path, which is the
    model's to judge like any other.
    """
    url = F.col("url")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = train_url_model(labelled).transform(parts)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules)
    model = F.when(F.col("blocked") == 1, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, model).alias("verdict"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table (url, unwanted): every host with every plain path, and unwanted paths on good hosts."""
    good, bad, plain = WANTED_HOSTS.split(), UNWANTED_HOSTS.split(), PLAIN_PATHS.split()
    rows = [(f"https://{h}{p}", float(h in bad)) for h in good + bad for p in plain]
    rows += [(f"https://{h}{p}", 1.0) for h in good[:10] for p in UNWANTED_PATHS.split()]
    return spark.createDataFrame(rows, "url string, unwanted double")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page of ``folder``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), labelled_urls(spark))
