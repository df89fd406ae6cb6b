"""Ingest runs, batches, resume, rollback, write modes and streaming on a temporary warehouse."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cairn.operators import bundle_reports as R
from cairn.operators import flatten
from cairn.operators import runs as ledger
from cairn.plans import ingest as I
from cairn.plans import jobs
from cairn.sources import bundles as B
from cairn.sources.tables import Warehouse
from cairn.streaming import bundle_stream

RUN_A = "20240201_000000_0a1b2c3d"
RUN_B = "20240201_000001_0a1b2c3e"


def _warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture(scope="module")
def bundles(spark, small_dir):
    return B.read_bundle_table(spark, os.path.join(small_dir, "bundle_files.parquet"))


def _table_rows(wh, run_id):
    return {t: sorted(map(tuple, wh.read(t).filter(F.col("run_id") == run_id)
                          .drop("loaded_at", "run_id").collect()), key=repr)
            for t in ("patients", "conditions", "observations")}


def test_one_shot_run_loads_the_flattened_rows(spark, bundles):
    wh = _warehouse(spark)
    result = I.ingest(wh, bundles, RUN_A, I.IngestOptions(per_batch_commit=False))
    totals = R.load_totals(bundles).collect()[0]
    assert result.status == "success"
    assert result.files_processed == totals.files_processed
    assert result.files_failed == totals.files_failed
    assert result.loaded == {"patients": totals.patients, "conditions": totals.conditions,
                             "observations": totals.observations}
    current = ledger.current_state(wh.read("ingest_runs")).collect()
    assert [(r.run_id, r.status) for r in current] == [(RUN_A, "success")]
    params = json.loads(current[0].parameters)
    assert set(params) == {"source_bucket", "source_prefix", "max_files", "batch_size",
                           "max_workers"}
    qc = wh.read("qc_summary").collect()
    assert len(qc) == 1 and qc[0].patients_count == totals.patients
    stamps = wh.read("patients").select("run_id", "loaded_at").distinct().collect()
    assert len(stamps) == 1 and stamps[0].run_id == RUN_A


def test_batch_size_does_not_change_the_rows(spark, bundles):
    one, many = _warehouse(spark), _warehouse(spark)
    I.ingest(one, bundles, RUN_A, I.IngestOptions(per_batch_commit=False))
    I.ingest(many, bundles, RUN_A, I.IngestOptions(batch_size=7, per_batch_commit=True))
    assert _table_rows(one, RUN_A) == _table_rows(many, RUN_A)
    progress = many.read("ingest_progress").collect()
    files = R.bundle_scan(bundles).count()
    assert sorted(r.batch_no for r in progress) == list(range((files + 6) // 7))


def test_resume_finishes_as_if_uninterrupted(spark, bundles):
    whole, resumed = _warehouse(spark), _warehouse(spark)
    I.ingest(whole, bundles, RUN_A, I.IngestOptions(batch_size=10))
    stopped = I.ingest(resumed, bundles, RUN_A, I.IngestOptions(batch_size=10, batch_limit=2))
    assert stopped.status == "running" and stopped.committed_batches == [0, 1]
    done = I.ingest(resumed, bundles, RUN_A, I.IngestOptions(batch_size=10))
    assert done.status == "success"
    assert _table_rows(whole, RUN_A) == _table_rows(resumed, RUN_A)
    states = ledger.current_state(resumed.read("ingest_runs")).collect()
    assert [(r.run_id, r.status) for r in states] == [(RUN_A, "success")]
    assert resumed.read("qc_summary").count() == 1


def test_violation_stops_the_run_and_keeps_earlier_batches(spark):
    # Made-up files: the second (in path order) holds a Condition with no subject.
    good = {"entry": [{"resource": {"resourceType": "Patient", "id": "p1"}}]}
    bad = {"entry": [{"resource": {"resourceType": "Condition", "id": "c1"}}]}
    at = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("a.json", at, json.dumps(good)), ("b.json", at, json.dumps(bad)),
                                ("c.json", at, json.dumps(good))],
                               "path string, modified_at timestamp, content string")
    wh = _warehouse(spark)
    result = I.ingest(wh, df, RUN_A, I.IngestOptions(batch_size=1))
    assert result.status == "failed" and result.error_message
    assert result.loaded == {"patients": 0, "conditions": 0, "observations": 0}
    assert wh.read("patients").count() == 1
    assert wh.read("conditions").count() == 0
    assert wh.read("qc_summary").count() == 0


def test_reload_twice_then_roll_back(spark, bundles):
    wh = _warehouse(spark)
    I.ingest(wh, bundles, RUN_A, I.IngestOptions(per_batch_commit=False))
    one = {t: wh.read(t).count() for t in ("patients", "conditions", "observations")}
    I.ingest(wh, bundles, RUN_B, I.IngestOptions(per_batch_commit=False))
    two = {t: wh.read(t).count() for t in one}
    assert two == {t: 2 * n for t, n in one.items()}
    deleted = {r.table_name: r.rows_deleted for r in jobs.rollback_run(spark, wh.root).collect()}
    assert deleted == one
    assert {t: wh.read(t).count() for t in one} == one
    assert ledger.current_state(wh.read("ingest_runs")).count() == 2


def test_rollback_checks_the_run_id(spark):
    wh = _warehouse(spark)
    with pytest.raises(ValueError):
        jobs.rollback_run(spark, wh.root, "../patients")


def test_incremental_runs_take_each_file_once(spark, bundles):
    wh = _warehouse(spark)
    cutoff = bundles.agg(F.percentile_approx("modified_at", 0.5)).collect()[0][0]
    early = bundles.filter(F.col("modified_at") < F.lit(cutoff))
    opts = I.IngestOptions(only_new_files=True, per_batch_commit=False)
    first = I.ingest(wh, early, RUN_A, opts)
    second = I.ingest(wh, bundles, RUN_B, opts)
    third = I.ingest(wh, bundles, "20240201_000002_0a1b2c3f", opts)
    totals = R.load_totals(bundles).collect()[0]
    assert first.files_processed + second.files_processed == totals.files_processed
    assert first.loaded["observations"] + second.loaded["observations"] == totals.observations
    assert third.files_processed == 0 and sum(third.loaded.values()) == 0


def test_write_modes(spark, bundles):
    new = jobs.stamped_rows(bundles, RUN_A)
    empty = {t: df.limit(0) for t, df in new.items()}
    n = {t: df.count() for t, df in new.items()}
    wh = _warehouse(spark)
    first = jobs.write_modes(spark, wh.root, new, "empty_only")
    assert [(r[2], r[3], r[4]) for r in first] == [("written", n[t], n[t]) for t in new]
    again = jobs.write_modes(spark, wh.root, new, "empty_only")
    assert [r[2] for r in again] == ["refused"] * 3
    appended = jobs.write_modes(spark, wh.root, jobs.stamped_rows(bundles, RUN_B), "append")
    assert [r[4] for r in appended] == [2 * n[t] for t in new]
    truncated = jobs.write_modes(spark, wh.root, new, "truncate")
    assert [r[4] for r in truncated] == [n[t] for t in new]
    skipped = jobs.write_modes(spark, wh.root, empty, "append")
    assert [r[2] for r in skipped] == ["skipped"] * 3


def test_stream_appends_each_file_once(spark, bundles):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    bundles.repartition(4).write.parquet(landing)
    wh = _warehouse(spark)
    checkpoint = wh.root + "/_checkpoint"
    got = {r.table_name: r.rows for r in
           bundle_stream.run_stream(spark, landing, wh, checkpoint, RUN_A, 2).collect()}
    totals = R.load_totals(bundles).collect()[0]
    assert got == {"patients": totals.patients, "conditions": totals.conditions,
                   "observations": totals.observations}
    again = {r.table_name: r.rows for r in
             bundle_stream.run_stream(spark, landing, wh, checkpoint, RUN_A, 2).collect()}
    assert again == got
    assert bundle_stream.stream_rejects(wh).count() == totals.files_failed


def test_unpublished_batch_is_invisible(spark, bundles):
    wh = _warehouse(spark)
    rows = jobs.stamped_rows(bundles, RUN_A)["patients"]
    wh.write_batch("patients", rows)
    assert wh.read("patients").count() == 0
    wh.publish_batches(RUN_A, [0])
    assert wh.read("patients").count() == rows.count()


def test_half_written_batch_is_hidden_then_replaced_on_resume(spark, bundles):
    whole, crashed = _warehouse(spark), _warehouse(spark)
    I.ingest(whole, bundles, RUN_A, I.IngestOptions(batch_size=10))
    # Simulate a fault: the run is registered and staged, and batch 0's patients
    # are written, but the batch is never published or recorded.
    options = I.IngestOptions(batch_size=10)
    crashed.append("ingest_runs", ledger.start_row(spark, RUN_A, None, None, "{}"))
    staged = I.stage(crashed, bundles, RUN_A, options)
    rows = flatten.from_staged(I.staged_kept(staged).filter("batch_no = 0"), "patients",
                                 carry=("batch_no",))
    crashed.write_batch("patients", I.batch_stamp(rows, RUN_A, dt.datetime(2024, 2, 1)))
    assert crashed.read("patients").count() == 0
    done = I.ingest(crashed, bundles, RUN_A, options)
    assert done.status == "success"
    assert _table_rows(whole, RUN_A) == _table_rows(crashed, RUN_A)


def test_ingest_job_reads_a_folder_of_bundle_files(spark, tmp_path):
    # Made-up bundle files in a temporary landing folder.
    landing = tmp_path / "landing" / "2024" / "01"
    landing.mkdir(parents=True)
    (landing / "a.json").write_text(json.dumps({"entry": [
        {"resource": {"resourceType": "Patient", "id": "p1", "birthDate": "1990-02-03"}},
        {"resource": {"resourceType": "Condition", "id": "c1",
                      "subject": {"reference": "Patient/p1"}}}]}))
    (landing / "b.json").write_text("[]")
    wh = str(tmp_path / "wh")
    row = jobs.ingest_run(spark, wh, str(tmp_path / "landing")).collect()[0]
    assert (row.status, row.files_processed, row.patients_loaded, row.conditions_loaded) == \
        ("success", 1, 1, 1)
    assert jobs.table_counts(spark, wh).collect()[0].row_count == 1


def test_a_run_of_many_batches_commits_several_at_a_time(spark, monkeypatch):
    text = '{"entry": [{"resource": {"resourceType": "Patient", "id": "p%d"}}]}'  # made up for the test
    files = spark.createDataFrame([(f"{i}.json", dt.datetime(2024, 1, 1), text % i) for i in range(7)], "path string, modified_at timestamp, content string")
    wh, commits, commit = _warehouse(spark), [], I.commit_batches
    monkeypatch.setattr(I, "MAX_COMMITS", 3)
    monkeypatch.setattr(I, "commit_batches", lambda *a: (commits.append(a[3]), commit(*a)))
    assert I.ingest(wh, files, RUN_A, I.IngestOptions(batch_size=1)).status == "success"
    assert commits == [[0, 1, 2], [3, 4, 5], [6]]
    assert wh.read("patients").count() == 7 and wh.read("ingest_progress").count() == 7
