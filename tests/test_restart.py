"""Runs that an error stopped, files of failed batches, and repeated appends. The bundles are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import threading

import pytest
from pyspark.sql import functions as F

from cairn.plans import jobs
from cairn.plans.ingest import IngestOptions, commit_batches, committed, ingest, staged_ddl
from cairn.session import scratch_path
from cairn.sources.tables import Warehouse

RUN = "20240201_000000_0a1b2c3d"


def bundles(spark, births):
    row = lambda n, born: (f"landing/{n}.json", dt.datetime(2024, 1, 1), json.dumps(
        {"resourceType": "Bundle", "entry": [{"resource": {"resourceType": "Patient", "id": f"p{n}", "birthDate": born}}]}))
    return spark.createDataFrame([row(n, born) for n, born in enumerate(births)], "path string, modified_at timestamp, content string")


def test_a_run_goes_on_after_a_write_error(spark, monkeypatch):
    warehouse, files = Warehouse(spark, scratch_path(spark, "wh")), bundles(spark, ["2000-01-01"] * 2)
    write, calls = Warehouse.write_batch, []

    def fails_once(self, table, rows):
        calls.append(table)
        if len(calls) == 2:
            raise OSError("the disk is full")
        write(self, table, rows)

    monkeypatch.setattr(Warehouse, "write_batch", fails_once)
    with pytest.raises(OSError):
        ingest(warehouse, files, RUN, IngestOptions(batch_size=1))
    assert warehouse.read("patients").count() == 1
    assert ingest(warehouse, files, RUN, IngestOptions(batch_size=1)).status == "success"
    assert sorted(r.patient_id for r in warehouse.read("patients").collect()) == ["p0", "p1"]
    assert warehouse.read("qc_summary").count() == 1


def test_a_mended_file_is_taken_by_the_next_run(spark):
    warehouse, options = Warehouse(spark, scratch_path(spark, "wh")), IngestOptions(batch_size=1, only_new_files=True)
    assert ingest(warehouse, bundles(spark, ["2000-01-01", "2000", "2000-01-01"]), None, options).status == "failed"
    assert ingest(warehouse, bundles(spark, ["2000-01-01"] * 3), None, options).files_processed == 2
    assert warehouse.read("patients").count() == 3


def test_a_rolled_back_run_id_is_refused(spark):
    warehouse, files = Warehouse(spark, scratch_path(spark, "wh")), bundles(spark, ["2000-01-01"])
    assert ingest(warehouse, files, RUN).status == "success"
    jobs.rollback_run(spark, warehouse.root, RUN)
    with pytest.raises(ValueError, match="rolled back"):
        ingest(warehouse, files, RUN)
    assert ingest(warehouse, files).status == "success"
    assert warehouse.read("patients").count() == 1


def test_appends_of_one_run_add_up(spark):
    root = scratch_path(spark, "wh")
    for expected in (2, 4):
        rows = jobs.stamped_rows(bundles(spark, ["2000-01-01"] * 2), RUN)
        written = jobs.write_modes(spark, root, rows, "append")
        assert written[0][3:] == (2, expected)
    assert Warehouse(spark, root).read("patients").agg(F.count("*")).first()[0] == 4


def test_an_incremental_run_goes_on_where_an_error_stopped_one(spark, monkeypatch):
    warehouse, files = Warehouse(spark, scratch_path(spark, "wh")), bundles(spark, ["2000-01-01"] * 3)
    options, write, calls = IngestOptions(batch_size=1, only_new_files=True), Warehouse.write_batch, []

    def fails_once(self, table, rows):
        calls.append(table)
        if len(calls) == 2:
            raise OSError("the disk is full")
        write(self, table, rows)

    monkeypatch.setattr(Warehouse, "write_batch", fails_once)
    with pytest.raises(OSError):
        ingest(warehouse, files, None, options)
    assert ingest(warehouse, files, None, options).files_processed == 2
    assert sorted(r.patient_id for r in warehouse.read("patients").collect()) == ["p0", "p1", "p2"]
    assert ingest(warehouse, files, None, options).files_processed == 0


def test_files_of_a_removed_run_are_new_again(spark):
    warehouse, options = Warehouse(spark, scratch_path(spark, "wh")), IngestOptions(batch_size=1, only_new_files=True)
    first = ingest(warehouse, bundles(spark, ["2000-01-01"] * 2), None, options)
    jobs.rollback_run(spark, warehouse.root, first.run_id)
    broken = bundles(spark, ["2000-01-01", "2000"])
    assert ingest(warehouse, broken, None, options).status == "failed"
    assert warehouse.read("patients").count() == 1
    jobs.cleanup_failed_runs(spark, warehouse.root)
    assert ingest(warehouse, bundles(spark, ["2000-01-01"] * 2), None, options).files_processed == 2
    assert warehouse.read("patients").count() == 2


def test_an_append_that_stops_shows_only_whole_tables(spark, monkeypatch):
    root, publish = scratch_path(spark, "wh"), Warehouse.publish
    condition = json.dumps({"entry": [{"resource": {"resourceType": "Patient", "id": "p"}}, {"resource": {
        "resourceType": "Condition", "id": "c", "subject": {"reference": "Patient/p"}}}]})
    files = spark.createDataFrame([("a.json", dt.datetime(2024, 1, 1), condition)], "path string, modified_at timestamp, content string")

    def stops(self, pairs, *tables):
        if "conditions" in tables:
            raise OSError("the disk is full")
        publish(self, pairs, *tables)

    monkeypatch.setattr(Warehouse, "publish", stops)
    with pytest.raises(OSError):
        jobs.write_modes(spark, root, jobs.stamped_rows(files, RUN), "append")
    warehouse = Warehouse(spark, root)
    assert (warehouse.read("patients").count(), warehouse.read("conditions").count()) == (1, 0)


def test_a_commit_writes_its_tables_side_by_side(spark, monkeypatch):
    wh, together = Warehouse(spark, scratch_path(spark, "wh")), threading.Barrier(3)
    monkeypatch.setattr(wh, "write_batch", lambda table, rows: together.wait(timeout=20))
    staged = spark.createDataFrame([], staged_ddl())
    counts = {0: {"files": 1, "patients": 1, "conditions": 1, "observations": 1}}
    commit_batches(wh, staged, RUN, [0], counts, dt.datetime(2024, 1, 1))
    assert committed(wh, RUN) == {0}
