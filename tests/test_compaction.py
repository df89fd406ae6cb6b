"""Compaction changes files, never rows. The bundles are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cairn import schemas
from cairn.plans import jobs
from cairn.plans.compaction import compact_tables, data_files
from cairn.plans.erasure import erase_patients, write_landing_table
from cairn.plans.ingest import IngestOptions, ingest
from cairn.session import scratch_path
from cairn.sources.tables import Warehouse

FIRST, SECOND = "20240201_000000_0a1b2c3d", "20240202_000000_0a1b2c3d"


def bundles(spark, names):
    def content(name):
        patient = {"resourceType": "Patient", "id": name, "gender": None if name == "p1" else "female"}
        reading = {"resourceType": "Observation", "id": f"o-{name}", "subject": {"reference": f"Patient/{name}"}}
        return json.dumps({"entry": [{"resource": patient}, {"resource": patient}, {"resource": reading}]})
    return spark.createDataFrame([(f"{name}.json", dt.datetime(2024, 1, 1), content(name)) for name in names],
                                 "path string, modified_at timestamp, content string")


@pytest.fixture
def warehouse(spark):
    store = Warehouse(spark, scratch_path(spark, "wh"))
    ingest(store, bundles(spark, ["p1", "p2", "p3"]), FIRST, IngestOptions(batch_size=1, per_batch_commit=False))
    ingest(store, bundles(spark, ["p1", "p4"]), SECOND, IngestOptions(batch_size=1, per_batch_commit=False))
    return store


def contents(store):
    return {table: sorted(map(tuple, store.read(table).collect()), key=str) for table in schemas.DATA_TABLES}


def ids(store):
    return sorted(row.patient_id for row in store.read("patients").collect())


def compacted(store, **options):
    return {row.table_name: tuple(row)[1:] for row in compact_tables(store.spark, store.root, **options).collect()}


def test_files_are_merged_and_rows_stay(warehouse):
    before = contents(warehouse)
    assert compacted(warehouse) == {"patients": (10, 5, 1), "conditions": (0, 0, 0), "observations": (5, 5, 1)}
    assert contents(warehouse) == before
    version = warehouse.merged("patients").first().version
    assert compacted(warehouse) == {"patients": (10, 1, 1), "conditions": (0, 0, 0), "observations": (5, 1, 1)}
    assert warehouse.merged("patients").first().version == version


def test_runs_go_on_and_roll_back(spark, warehouse):
    compacted(warehouse)
    jobs.rollback_run(spark, warehouse.root, SECOND)
    assert ids(warehouse) == ["p1", "p1", "p2", "p2", "p3", "p3"]
    ingest(warehouse, bundles(spark, ["p1", "p4", "p5"]), None, IngestOptions(only_new_files=True))
    assert ids(warehouse) == ["p1", "p1", "p2", "p2", "p3", "p3", "p4", "p4", "p5", "p5"]
    before = contents(warehouse)
    assert compacted(warehouse)["patients"] == (10, 2, 1)
    assert contents(warehouse) == before


def test_a_stop_half_way_changes_nothing(warehouse, monkeypatch):
    before = contents(warehouse)
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "set_merged", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compacted(warehouse)
    assert contents(warehouse) == before
    assert compacted(warehouse)["patients"] == (10, 5, 1)
    assert contents(warehouse) == before


def test_erased_patients_leave_merged_files(spark, warehouse):
    compacted(warehouse)
    write_landing_table(bundles(spark, ["p1", "p2"]), landing := scratch_path(spark, "landing"))
    found = {row.table_name: row.rows_deleted for row in erase_patients(spark, warehouse.root, landing, ["p1"]).collect()}
    assert found == {"bundle_files": 1, "patients": 4, "conditions": 0, "observations": 2}
    assert spark.read.parquet(warehouse.merged_path("patients")).where("patient_id = 'p1'").isEmpty()
    assert ids(warehouse) == ["p2", "p2", "p3", "p3", "p4", "p4"]


def test_a_truncating_write_replaces_merged_files(spark, warehouse):
    compacted(warehouse)
    jobs.write_modes(spark, warehouse.root, jobs.stamped_rows(bundles(spark, ["p9"]), FIRST), "truncate")
    assert ids(warehouse) == ["p9", "p9"]


def test_files_reach_their_size(spark, small_dir):
    store, given = Warehouse(spark, scratch_path(spark, "wh")), jobs.open_tables(spark, small_dir)
    rows = given.read("observations")
    for batch in range(4):
        store.write_batch("observations", rows.withColumn("load_batch", rows.loaded_at.isNull().cast("int") + batch))
    store.publish(rows.select("run_id").distinct().crossJoin(spark.range(4).toDF("load_batch")), "observations")
    target = data_files(store, "observations").agg({"bytes": "sum"}).first()[0] // 6
    count = rows.count()
    merged = compacted(store, target_bytes=target)["observations"]
    files = data_files(store, "observations").collect()
    assert merged[0] == store.read("observations").count() == 4 * count and 2 < merged[2] == len(files) < merged[1]
    assert sum(file.bytes < target / 2 for file in files) <= 1
    assert store.read("observations").exceptAll(rows.union(rows).union(rows).union(rows)).isEmpty()


def test_imported_rows_of_many_runs_take_few_files(spark, warehouse):
    at = dt.datetime(2023, 1, 1)
    rows = [(f"q{i}", *[None] * 9, f"20230101_000000_{i:08x}", at) for i in range(60)]
    warehouse.import_merged("patients", spark.createDataFrame(rows, schemas.struct("patients")).coalesce(2))
    assert {r.patient_id for r in warehouse.read("patients").collect()} == {f"q{i}" for i in range(60)}
    assert data_files(warehouse, "patients").count() == 2
    assert warehouse.drop_run("patients", rows[0][10]) == 1 and warehouse.read("patients").count() == 59
    ingest(warehouse, bundles(spark, ["p5"]), "20240203_000000_0a1b2c3d")
    assert warehouse.read("patients").count() == 61  # the bundle names its patient twice


def test_a_table_goes_back_to_its_imported_rows(spark, warehouse):
    row = ("q1", *[None] * 9, "20230101_000000_0a1b2c3d", dt.datetime(2023, 1, 1))
    parts = warehouse.import_merged("patients", spark.createDataFrame([row, row], schemas.struct("patients")))
    new = jobs.stamped_rows(bundles(spark, ["p9"]), FIRST)
    for mode, after in (("append", ["p9", "p9", "q1", "q1"]), ("truncate", ["p9", "p9"])):
        jobs.write_modes(spark, warehouse.root, new, mode)
        assert ids(warehouse) == after
        warehouse.restore("patients", parts)
        assert ids(warehouse) == ["q1", "q1"]
