"""Plan shapes: the base table runs without Python UDFs or cartesian products,
and single-table profiles read their table once."""

import pytest
from curbside.operators.evaluate import confusion
from curbside.operators.profile import most_frequent, null_profile
from curbside.plans.summary_jobs import base_table
from curbside.sources.tables import HOURS_COLUMNS, read_table

from .conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_base_table_plan_has_no_python_or_cartesian_steps(spark):
    plan = plan_of(base_table(spark, data_dir("sf0.01")))
    for step in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert step not in plan


@pytest.mark.parametrize("build", [
    lambda b: null_profile(b),
    lambda b: most_frequent(b, HOURS_COLUMNS),
])
def test_profiles_scan_once(spark, build):
    business = read_table(spark, data_dir("sf0.01"), "business")
    assert plan_of(build(business)).count("FileScan") == 1


def test_confusion_counts_scan_once(spark):
    df = spark.read.parquet(data_dir("sf0.01") + "/business.parquet").selectExpr(
        "CAST(stars > 3 AS DOUBLE) AS label", "CAST(is_open AS DOUBLE) AS prediction")
    assert plan_of(confusion(df)).count("FileScan") == 1
