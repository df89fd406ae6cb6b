"""Plan shape: no Python UDFs, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import os

import pytest

from cairn.plans import jobs
from cairn.plans.ingest import staged_items
from cairn.session import apply_required_conf

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["flatten_observations", "bundle_rejects", "schema_violations",
                                  "risk_cohort", "condition_prevalence", "abnormal_labs",
                                  "vital_signs_exact_median", "patients_latest"])
def test_no_python_in_plans(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_report_filters_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.abnormal_labs(spark, small_dir))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,laboratory)" in plan
    schemas = [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]
    assert schemas
    for read in schemas:
        assert "value_string" not in read and "loaded_at" not in read and "run_id" not in read


def test_listing_prunes_the_content_column(spark, small_dir):
    plan = _plan(jobs.bundle_scan(spark, small_dir))
    assert "ReadSchema: struct<path:string,modified_at:timestamp>" in plan


def test_name_limit_is_applied_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.condition_burden(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_rolled_back_runs_are_pruned_at_planning(spark, small_dir, tmp_path):
    from cairn.sources.tables import FolderTables, Warehouse
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.import_table("patients", FolderTables(spark, small_dir).read("patients"))
    run = wh.read("patients").select("run_id").first().run_id
    wh.drop_run("patients", run)
    plan = _plan(wh.read("patients"))
    assert "PartitionFilters" in plan and run in plan
    assert wh.read("patients").filter(f"run_id = '{run}'").count() == 0
    assert os.path.isdir(str(tmp_path / "wh" / "patients" / f"run_id={run}"))


def test_staging_reads_each_shared_part_of_a_resource_once(spark):
    files = spark.createDataFrame([("a.json", None, "{}", 0)], "path string, modified_at timestamp, content string, batch_no int")
    plan = staged_items(files)._jdf.queryExecution().optimizedPlan().toJSON()
    for name in ("birthDate", "onsetDateTime", "abatementDateTime", "effectiveDateTime"):
        assert plan.count(f"$.{name}") == 1


def test_tables_of_many_partitions_are_listed_by_few_tasks(spark, tmp_path):
    apply_required_conf(spark)
    for run in range(300):
        (tmp_path / "t" / f"run_id={run}").mkdir(parents=True)
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        spark.read.schema("id int, run_id int").parquet(str(tmp_path / "t"))
        tracker = spark.sparkContext.statusTracker()
        stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
        assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages) <= 128
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
