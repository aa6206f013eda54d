import os

from pyspark.sql import functions as F

from careerscope.plans import learned


def test_earnings_model_beats_the_mean_on_held_out_ids(spark, data_root):
    inst = learned._features(spark.read.parquet(os.path.join(data_root, "sf0.1", "institutions.parquet")))
    labelled = inst.where(F.col("earnings_10yrs") > 0)
    held = F.abs(F.hash("institution_id")) % 5 == 0
    model = learned.earnings_model(labelled.where(~held))
    test = model.transform(labelled.where(held))
    mean = labelled.where(~held).agg(F.avg("earnings_10yrs")).first()[0]
    s = test.agg(F.sum((F.col("earnings_10yrs") - F.col("prediction")) ** 2).alias("sse"),
                 F.sum((F.col("earnings_10yrs") - F.lit(mean)) ** 2).alias("sst")).first()
    assert 1 - s.sse / s.sst > 0.2


def test_predictions_cover_ids_without_earnings(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    out = learned.predict_institution_earnings(spark, folder)
    inst = spark.read.parquet(os.path.join(folder, "institutions.parquet"))
    expected = inst.groupBy("institution_id").agg(
        F.max(F.coalesce("earnings_10yrs", F.lit(0.0)) > 0).alias("h")).where(~F.col("h")).count()
    assert out.count() == expected
    assert out.where(~(F.col("predicted_earnings") > 0)).count() == 0


def _held(key):
    return F.pmod(F.xxhash64(key), F.lit(5)) == 0


def test_salary_model_beats_the_median_of_the_category(spark, data_root):
    jobs = spark.read.parquet(os.path.join(data_root, "sf0.1", "job_listings.parquet"))
    known = learned.latest_adverts(jobs).where("salary_avg > 0").withColumn("category", F.col("terms")[0]).cache()
    train, test = known.where(~_held("job_id")), known.where(_held("job_id"))
    medians = train.groupBy("category").agg(F.median("salary_avg").alias("usual"))
    errors = learned.salary_model(train).transform(test).join(medians, "category").agg(
        F.avg(F.abs(F.exp("prediction") - F.col("salary_avg"))).alias("model"),
        F.avg(F.abs(F.col("usual") - F.col("salary_avg"))).alias("median")).first()
    assert errors.model < 0.8 * errors["median"]


def test_predicted_salaries_cover_adverts_without_pay(spark):
    rows = [("a", "2025-09-01", None, "Clerk"), ("a", "2025-09-02", 50.0, "Clerk"), ("b", "2025-09-01", 70.0, "Senior clerk"),
            ("b", "2025-09-02", None, "Senior clerk"), ("c", "2025-09-01", 90.0, None), ("d", "2025-09-01", None, None)]
    jobs = spark.createDataFrame(rows, "job_id string, load_date string, salary_avg double, job_title string").select(
        "*", F.lit("x").alias("category"), F.lit(None).cast("string").alias("state"), F.lit("y").alias("company"))
    found = {r.job_id: r.predicted_salary for r in learned.predict_missing_salary_df(jobs).collect()}
    assert set(found) == {"b", "d"} and all(50 <= v <= 90 for v in found.values())
    assert learned.predict_missing_salary_df(jobs.where("salary_avg is null")).count() == 0


def test_title_model_beats_the_most_common_group(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    titles, groups = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("employment_projections", "title_groups"))
    known = learned.labelled_titles(titles, groups).cache()
    test = learned.title_model(known.where(~_held("occupation_title"))).transform(known.where(_held("occupation_title")))
    right = test.agg(F.avg((F.col("predicted_group") == F.col("occupation_group")).cast("int"))).first()[0]
    top = known.groupBy("occupation_group").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert right > top
    out = learned.classify_unmapped_titles(spark, folder)
    mapped = [r[0] for r in groups.select("occupation_title").collect()]
    wanted = {r[0] for r in titles.select("occupation_title").distinct().collect()} - set(mapped) - {None}
    assert {r.occupation_title for r in out.collect()} == wanted
    assert out.where("confidence between 0 and 1").count() == len(wanted)


def test_peer_groups_place_each_institution_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    out = learned.institution_peer_clusters(spark, folder).toPandas()
    ids = spark.read.parquet(f"{folder}/institutions.parquet").select("institution_id").distinct().count()
    assert len(out) == out.institution_id.nunique() == ids
    assert (out.groupby("peer_group").institution_id.count() == out.groupby("peer_group").peers.first()).all()
    assert out.peer_group.nunique() > 1
