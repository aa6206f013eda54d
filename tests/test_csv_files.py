import pytest
from pyspark.sql import functions as F

from careerscope.plans import loads
from careerscope.sources.schemas import WARN_CSV_FIELDS
from careerscope.sources.tables import read_csv_feed

HEADER = ",".join(WARN_CSV_FIELDS)


def _line(company, workers, day="2025-03-01"):
    return f"CA,{company},Town,{workers},2025-01-01,{day},Closure,,,,"


def _file(tmp_path, name, *lines, header=HEADER):
    path = tmp_path / name
    path.write_text("\n".join([header, *lines]) + "\n")
    return f"file://{path}"


def test_files_are_merged_in_turn_and_counted(spark, tmp_path):
    # Made up for the test: a repeated notice, an amended one, one without company, and awkward names.
    first = _file(tmp_path, "a.csv", _line("Acme", 10), _line("Acme", 12), _line('"Say ""hi"", Inc"', 1), _line("", 5))
    second = _file(tmp_path, "b.csv", _line("Acme", 20), _line('"Two\nlines"', 3), _line("", 5))
    table = f"{tmp_path}/events"
    out = loads.load_csv_files_into(spark, [("layoffs", "a", first), ("layoffs", "b", second)],
                                    {"layoffs": table}, f"{tmp_path}/work")
    assert [tuple(r) for r in out.orderBy("source_file").collect()] == [
        ("layoffs", "a", 4, 3, 3, 0), ("layoffs", "b", 3, 3, 2, 1)]
    rows = spark.read.parquet(table).collect()
    assert sorted((r.company or "", r.number_of_workers) for r in rows) == [
        ("", 5), ("", 5), ("Acme", 20), ('Say "hi", Inc', 1), ("Two\nlines", 3)]


def test_many_files_take_few_jobs_and_keep_their_order(spark, tmp_path):
    # Made up for the test: each file amends the notice of the one before; every third has its columns reversed.
    files = []
    for n in range(40):
        lines = [_line("Acme", n), _line(f"c{n // 2}", n), _line("", n)]
        header = HEADER
        if n % 3 == 0:
            header, *lines = [",".join(reversed(x.split(","))) for x in (HEADER, *lines)]
        files.append(("layoffs", f"f{n}", _file(tmp_path, f"{99 - n} 5%+a.csv", *lines, header=header)))
    spark.sparkContext.setJobGroup("many files", "")
    out = loads.load_csv_files_into(spark, files, {"layoffs": f"{tmp_path}/events"}, f"{tmp_path}/work").collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("many files")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [tuple(r)[1:] for r in out] == [(f"f{n}", 3, 3, 3 - (n > 0) - n % 2, (n > 0) + n % 2) for n in range(40)]
    rows = sorted((r.company or "", r.number_of_workers) for r in spark.read.parquet(f"{tmp_path}/events").collect())
    assert rows == sorted([("Acme", 39), *((f"c{k}", 2 * k + 1) for k in range(20)), *(("", n) for n in range(40))])
    assert len(jobs) < 80


def test_a_bad_file_leaves_the_table(spark, tmp_path):
    table = f"{tmp_path}/events"
    good = _file(tmp_path, "a.csv", _line("Acme", 10))
    loads.load_csv_file_into(spark, "layoffs", good, table, f"{tmp_path}/work")
    short = _file(tmp_path, "b.csv", "CA,Acme", header="state,company")
    with pytest.raises(ValueError, match="city, number_of_workers, .*industry"):
        loads.load_csv_file_into(spark, "layoffs", short, table, f"{tmp_path}/work")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        loads.load_csv_file_into(spark, "layoffs", f"file://{tmp_path}/none.csv", table, f"{tmp_path}/work")
    assert [r.number_of_workers for r in spark.read.parquet(table).collect()] == [10]


def test_positions_follow_the_records_of_a_split_file(spark, tmp_path):
    path = _file(tmp_path, "long.csv", *[_line(f"c{i:05}", i) for i in range(5000)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        found = read_csv_feed(spark, path, ["company"])
        assert found.select(F.spark_partition_id()).distinct().count() > 1
        assert [r.company for r in found.orderBy("position").collect()] == [f"c{i:05}" for i in range(5000)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
