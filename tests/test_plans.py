"""Plan checks: lookups broadcast, the grid needs no join, only the entity decoder runs Python."""

import os

from careerscope.plans import feeds, models, reports


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_mart_broadcasts_lookups_and_explodes_the_grid(spark, data_root, capsys):
    plan = _plan(models.roi_outlook_mart(spark, os.path.join(data_root, "sf0.01")), capsys)
    assert "BroadcastHashJoin" in plan and "Generate" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonEval" not in plan and "ArrowEvalPython" not in plan


def test_only_entity_decoding_calls_python(spark, data_root, capsys):
    plan = _plan(feeds.transform_job_adverts(spark, os.path.join(data_root, "sf0.01")), capsys)
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_report_scans_only_needed_columns(spark, data_root, capsys):
    plan = _plan(reports.layoff_stats(spark, os.path.join(data_root, "sf0.01")), capsys)
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "closure_layoff" not in read and "number_of_workers" in read
