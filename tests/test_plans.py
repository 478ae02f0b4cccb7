"""Plan shape of every table job: all work stays in Spark's own operators and no window or sort
runs over the whole data in one task."""

from __future__ import annotations

import re

import pytest

from busline.cli import JOBS
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_and_no_global_window(spark, name):
    plan = physical_plan(JOBS[name](spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not re.search(r"Window \[.*\], \[\], \[", plan), plan
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only a global aggregate of partial results (one row per task) may use one partition.
            assert "HashAggregate(keys=[]" in lines[i - 1], plan


@pytest.mark.parametrize("name", ["message_counts_10s", "running_count", "running_concat"])
def test_jobs_by_text_do_not_read_producers(spark, name):
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", physical_plan(JOBS[name](spark, data_dir("sf0.001"))))
    assert schemas and all("key:" not in s for s in schemas), schemas


@pytest.mark.parametrize("name", ["running_count", "running_concat"])
def test_running_results_number_each_record_in_one_shuffle(spark, name):
    """Texts are shuffled by their own value to drop copies and to number them, and for nothing else."""
    plan = physical_plan(JOBS[name](spark, data_dir("sf0.001")))
    by_text = [line for line in plan.split("\n") if re.search(r"Exchange hashpartitioning\(.*\bvalue#", line)]
    assert len(by_text) == 2, plan
