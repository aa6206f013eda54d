"""Learned estimates with Spark ML.

Ten-year earnings of institutions that report none, pay of adverts that give
none, occupation groups of titles that the map lacks, and peer groups of
institutions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Imputer, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careerscope.functions.money import roi
from careerscope.operators.dedupe import keep_last
from careerscope.sources.tables import Tables

EARNINGS_FEATURES = ("tuition_in_state", "tuition_out_of_state", "avg_net_price", "federal_grants",
                     "loans_amount", "admission_rate", "completion_rate", "median_debt", "school_type",
                     "ownership", "student_size", "earnings_6yrs")


def earnings_model(train: DataFrame, seed: int = 7):
    feats = [f"f_{c}" for c in EARNINGS_FEATURES]
    stages = [
        Imputer(inputCols=feats, outputCols=[f"{c}_i" for c in feats], strategy="median"),
        VectorAssembler(inputCols=[f"{c}_i" for c in feats], outputCol="features"),
        RandomForestRegressor(labelCol="earnings_10yrs", featuresCol="features", numTrees=40, maxDepth=8,
                              seed=seed),
    ]
    return Pipeline(stages=stages).fit(train)


def _features(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"f_{c}") for c in EARNINGS_FEATURES])


def predict_institution_earnings_df(institutions: DataFrame) -> DataFrame:
    """One row per id whose rows all lack earnings: a positive, finite predicted ten-year earnings."""
    inst = _features(institutions)
    train = inst.where(F.col("earnings_10yrs") > 0)
    model = earnings_model(train)
    missing_ids = inst.groupBy("institution_id").agg(
        F.max(F.coalesce(F.col("earnings_10yrs"), F.lit(0.0)) > 0).alias("has")).where(~F.col("has"))
    rows = inst.join(missing_ids.select("institution_id"), "institution_id", "left_semi")
    rows = rows.dropDuplicates(["institution_id"])
    floor = train.agg(F.min("earnings_10yrs").alias("m"))
    pred = model.transform(rows).crossJoin(F.broadcast(floor))  # one-row side
    return pred.select("institution_id", F.greatest(F.col("prediction"), F.col("m")).alias("predicted_earnings"))


def predict_institution_earnings(spark: SparkSession, folder: str) -> DataFrame:
    return predict_institution_earnings_df(Tables(spark, folder).institutions)


def _words(text: str) -> Column:
    return F.split(F.lower(F.trim(F.coalesce(F.col(text), F.lit("")))), r"\s+")


# --- pay of adverts ----------------------------------------------------------------------

PAY_FEATURES = ("category", "state", "company")


def latest_adverts(jobs: DataFrame) -> DataFrame:
    """Each advert's latest listing as (job_id, salary_avg, terms); terms are its title's words and features."""
    latest = keep_last(jobs.select("job_id", "load_date", "salary_avg", "job_title", *PAY_FEATURES),
                       ["job_id"], ["load_date"])
    named = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c), F.lit(""))) for c in PAY_FEATURES]
    return latest.select("job_id", "salary_avg", F.concat(F.array(*named), _words("job_title")).alias("terms"))


def salary_model(train: DataFrame) -> PipelineModel:
    """The logarithm of pay as a sum of what each term adds, so seniority and place act in per cent."""
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14, binary=True),
        LinearRegression(labelCol="log_salary", regParam=0.01, elasticNetParam=0.0, standardization=False,
                         solver="l-bfgs", maxIter=50),
    ]).fit(train.withColumn("log_salary", F.ln("salary_avg")))


def predict_missing_salary_df(jobs: DataFrame) -> DataFrame:
    """Predicted pay of each advert whose latest listing gives none, within the range of known pay.

    Without any known pay there is nothing to learn from and no row.
    """
    adverts = latest_adverts(jobs)
    known = adverts.where("salary_avg > 0")
    least, most = known.agg(F.min("salary_avg"), F.max("salary_avg")).first()
    missing = adverts.where("salary_avg is null")
    if least is None:
        return missing.select("job_id", F.lit(0.0).alias("predicted_salary")).limit(0)
    pay = F.greatest(F.lit(least), F.least(F.lit(most), F.exp("prediction")))
    return salary_model(known).transform(missing).select("job_id", pay.alias("predicted_salary"))


# --- occupation groups of titles -----------------------------------------------------------

def labelled_titles(projections: DataFrame, title_groups: DataFrame) -> DataFrame:
    """(occupation_title, occupation_group, terms) of the projections' titles that the map gives one group."""
    mapped = title_groups.groupBy("occupation_title").agg(
        F.min("occupation_group").alias("occupation_group"), F.max("occupation_group").alias("other")).where(
        "occupation_group = other").drop("other")
    titles = projections.select("occupation_title").distinct()
    return titles.join(mapped, "occupation_title").withColumn("terms", _words("occupation_title"))


def title_model(train: DataFrame) -> PipelineModel:
    """Naive Bayes on the words of a title."""
    groups = StringIndexer(inputCol="occupation_group", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14),
        NaiveBayes(labelCol="label", smoothing=0.1),
        IndexToString(inputCol="prediction", outputCol="predicted_group", labels=groups.labels),
    ]).fit(groups.transform(train))


def classify_unmapped_titles_df(projections: DataFrame, title_groups: DataFrame) -> DataFrame:
    """A proposed occupation group, with its probability, for each title without an entry in the map."""
    titles = projections.select("occupation_title").where("occupation_title is not null").distinct()
    unmapped = titles.join(title_groups, "occupation_title", "left_anti").withColumn("terms", _words("occupation_title"))
    found = title_model(labelled_titles(projections, title_groups)).transform(unmapped)
    return found.select("occupation_title", "predicted_group",
                        F.array_max(vector_to_array("probability")).alias("confidence"))


# --- peer groups of institutions --------------------------------------------------------------

PEER_FEATURES = ("tuition_in_state", "avg_net_price", "earnings_10yrs", "median_debt", "admission_rate",
                 "completion_rate")


def institution_peer_clusters_df(institutions: DataFrame, groups: int = 8, seed: int = 7) -> DataFrame:
    """Each institution's peer group by k-means, and its return on tuition beside the group's median.

    Measures are scaled to equal weight; a missing or zero one counts as the
    median of all.  An institution listed twice counts once, by its latest row.
    """
    latest = keep_last(institutions.select("institution_id", "load_timestamp", *PEER_FEATURES),
                       ["institution_id"], ["load_timestamp", *PEER_FEATURES])
    known = latest.select("*", *[F.when(F.col(c) > 0, F.col(c)).alias(f"f_{c}") for c in PEER_FEATURES])
    names = [f"f_{c}" for c in PEER_FEATURES]
    model = Pipeline(stages=[
        Imputer(inputCols=names, outputCols=[f"{c}_i" for c in names], strategy="median"),
        VectorAssembler(inputCols=[f"{c}_i" for c in names], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=groups, seed=seed, predictionCol="peer_group"),
    ]).fit(known)
    placed = model.transform(known).select(
        "institution_id", "peer_group", roi(F.col("f_earnings_10yrs"), F.col("tuition_in_state")).alias("roi"))
    peers = placed.groupBy("peer_group").agg(F.count("*").alias("peers"), F.median("roi").alias("peer_median_roi"))
    return placed.join(peers, "peer_group").select(
        "institution_id", "peer_group", "peers", "roi", "peer_median_roi",
        (F.col("roi") - F.col("peer_median_roi")).alias("roi_above_peers"))


def predict_missing_salary(spark: SparkSession, folder: str) -> DataFrame:
    return predict_missing_salary_df(Tables(spark, folder).job_listings)


def classify_unmapped_titles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return classify_unmapped_titles_df(t.employment_projections, t.title_groups)


def institution_peer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return institution_peer_clusters_df(Tables(spark, folder).institutions)
