"""Run ledger semantics on small made-up ledgers."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cairn import schemas
from cairn.operators import runs

T0 = dt.datetime(2024, 1, 10, 12, 0, 0)


def _ledger(spark, rows):
    # Made-up ledger rows: (run_id, started_at, completed_at, status, files_processed).
    full = [(rid, start, end, status, "bucket", "landing/", files, 1, 2, 3, None, "{}")
            for rid, start, end, status, files in rows]
    return spark.createDataFrame(full, schemas.struct("ingest_runs"))


def test_current_state_prefers_completed_then_greatest_status(spark):
    ledger = _ledger(spark, [
        ("20240110_120000_aaaaaaaa", T0, None, "running", None),
        ("20240110_120000_aaaaaaaa", T0, T0 + dt.timedelta(seconds=90), "success", 5),
        ("20240110_130000_bbbbbbbb", T0 + dt.timedelta(hours=1), None, "running", None),
        ("20240110_140000_cccccccc", T0, T0, "failed", 0),
        ("20240110_140000_cccccccc", T0, T0, "success", 0),
    ])
    state = {r.run_id: r.status for r in runs.current_state(ledger).collect()}
    assert state == {"20240110_120000_aaaaaaaa": "success", "20240110_130000_bbbbbbbb": "running",
                     "20240110_140000_cccccccc": "success"}


def test_history_durations_and_order(spark):
    ledger = _ledger(spark, [
        ("20240110_120000_aaaaaaaa", T0, T0 + dt.timedelta(seconds=90, microseconds=999999),
         "success", 5),
        ("20240110_130000_bbbbbbbb", T0 + dt.timedelta(hours=1), None, "running", None),
    ])
    rows = runs.run_history(ledger, 10).collect()
    assert [r.run_id for r in rows] == ["20240110_130000_bbbbbbbb", "20240110_120000_aaaaaaaa"]
    assert [r.duration_seconds for r in rows] == [None, 90]
    assert len(runs.run_history(ledger, 1).collect()) == 1


def test_stale_runs_use_the_time_limit(spark):
    as_of = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    ledger = _ledger(spark, [
        ("20240131_230000_aaaaaaaa", dt.datetime(2024, 1, 31, 23, 30), None, "running", None),
        ("20240131_220000_bbbbbbbb", dt.datetime(2024, 1, 31, 22, 0), None, "running", None),
    ])
    rows = runs.stale_runs(ledger, as_of).collect()
    assert [(r.run_id, r.age_seconds) for r in rows] == [("20240131_220000_bbbbbbbb", 7200)]


def test_stop_latest_running_completes_only_that_run(spark):
    ledger = _ledger(spark, [
        ("20240110_120000_aaaaaaaa", T0, None, "running", None),
        ("20240110_130000_bbbbbbbb", T0 + dt.timedelta(hours=1), None, "running", None),
    ])
    stop = runs.stop_latest_running(ledger).collect()
    assert [(r.run_id, r.status, r.error_message, r.files_processed) for r in stop] == \
        [("20240110_130000_bbbbbbbb", "failed", "stopped", 0)]
    assert stop[0].started_at == T0 + dt.timedelta(hours=1)


def test_run_ids_and_parameters(spark):
    assert runs.RUN_ID_PATTERN.match(runs.new_run_id())
    for bad in ("", "../x", "20240101_000000_ABCDEF12", "20240101_000000_0a1b2c3d/.."):
        with pytest.raises(ValueError):
            runs.check_run_id(bad)
    params = json.loads(runs.parameters_json("b", "p/", None, 100, 10))
    assert params == {"source_bucket": "b", "source_prefix": "p/", "max_files": None,
                      "batch_size": 100, "max_workers": 10}
