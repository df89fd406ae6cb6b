"""Feeds of a landing folder, each ingested as a run of its own. The bundle files are made up for the test."""

from __future__ import annotations

import json

from cairn.plans import jobs
from cairn.session import scratch_path
from cairn.sources.landing import list_files
from cairn.sources.tables import Warehouse


def patient(name, born="1990-01-01"):
    return json.dumps({"entry": [{"resource": {"resourceType": "Patient", "id": name, "birthDate": born}}]})


def test_one_feeds_violation_leaves_the_others_alone(spark, tmp_path):
    files = {"in/a/1.json": patient("p1"), "in/a/2024/_2.json": patient("p2"), "in/a/.3.json": "", "in/a/x.JSON": patient("no"),
             "in/b/1.json": patient("bad", "1990"), "in/bb/1.json": patient("p3")}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    root = scratch_path(spark, "wh")
    found = {r.source_prefix: tuple(r)[2:] for r in jobs.ingest_feeds(spark, root, str(tmp_path), ["in/a/", "in/b/", "in/bb/", "in/none/"], "bucket").collect()}
    assert found == {"in/a/": ("success", 3, 2, 2, 0, 0), "in/b/": ("failed", 1, 0, 0, 0, 0),
                     "in/bb/": ("success", 1, 1, 1, 0, 0), "in/none/": ("success", 0, 0, 0, 0, 0)}
    warehouse = Warehouse(spark, root)
    assert sorted(r.patient_id for r in warehouse.read("patients").collect()) == ["p1", "p2", "p3"]
    assert warehouse.read("qc_summary").count() == 3
    assert [tuple(r)[:1] + tuple(r)[2:] for r in jobs.unloaded_resources(spark, root, str(tmp_path)).collect()] == [("in/b/1.json", 1, 0, 0)]
    runs = warehouse.read("ingest_runs").where("status <> 'running'").collect()
    assert {(r.source_bucket, r.source_prefix) for r in runs} == {("bucket", feed) for feed in found}


def test_many_folders_are_listed_once(spark, tmp_path):
    for n in range(70):
        (tmp_path / str(n) / "deep").mkdir(parents=True)
        (tmp_path / str(n) / "top").write_text("x")
        (tmp_path / str(n) / "deep" / "low").write_text("xy")
    found = list_files(spark, str(tmp_path)).collect()
    assert len(found) == len({r.path for r in found}) == 140 and sum(r.size for r in found) == 210
    assert {r.path for r in list_files(spark, str(tmp_path), "69/d").collect()} == {"69/deep/low"}
