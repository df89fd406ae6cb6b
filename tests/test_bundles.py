"""Bundle listing, decoding and flattening against the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import math
import json
import os

import pytest
from pyspark.sql import functions as F

from cairn.operators import bundle_reports as R
from cairn.plans import ingest as I
from cairn.sources import bundles as B
from cairn.sources.landing import read_landing

from . import bruteforce as BF


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def source(spark, table_dir):
    df = B.read_bundle_table(spark, os.path.join(table_dir, "bundle_files.parquet"))
    return df, [r.asDict() for r in df.collect()]


def test_scan_lists_lower_case_json_at_any_depth(source):
    df, rows = source
    got = {r.path for r in R.bundle_scan(df).collect()}
    assert got == {r["path"] for r in BF.listed(rows)}
    assert not any(p.endswith((".JSON", ".ndjson", ".json.tmp", ".json.bak")) for p in got)


def test_scan_prefix_is_plain_text(source):
    df, rows = source
    prefix = "landing/feed_e"
    got = {r.path for r in R.bundle_scan(df, prefix).collect()}
    assert got == {r["path"] for r in BF.listed(rows, prefix)}


def test_capped_scan_takes_first_paths_in_byte_order(source):
    df, rows = source
    expected = sorted((r["path"] for r in BF.listed(rows)), key=lambda p: p.encode("utf-8"))
    assert [r.path for r in R.bundle_scan_capped(df, 7).orderBy("path").collect()] == expected[:7]
    assert R.bundle_scan_capped(df, 0).count() == len(expected)
    assert R.bundle_scan_capped(df, None).count() == len(expected)


def test_decode_and_rejects_match_rules(source):
    df, rows = source
    expected = {}
    for r in BF.listed(rows):
        is_obj, n, failed, _ = BF.decode(r["content"])
        expected[r["path"]] = (is_obj, n, failed)
    got = {r.path: (r.is_object, r.entry_count) for r in R.bundle_decode(df).collect()}
    assert got == {p: (v[0], v[1]) for p, v in expected.items()}
    rejected = {r.path: r.error for r in R.bundle_rejects(df).collect()}
    assert set(rejected) == {p for p, v in expected.items() if v[2]}
    assert all(rejected.values())


@pytest.mark.parametrize("table", ["patients", "conditions", "observations"])
def test_flatten_matches_rules(source, table):
    df, rows = source
    build = {"patients": R.flatten_patients, "conditions": R.flatten_conditions,
             "observations": R.flatten_observations}[table]
    assert _bag(build(df).collect()) == _bag(BF.flattened(rows, table))


def test_routing_and_type_counts(source):
    df, rows = source
    kept = BF.kept_resources(rows)
    routed = R.resource_routing(df).collect()
    assert len(routed) == len(kept)
    counts = {r.resource_type: r for r in R.resource_type_counts(df).collect()}
    assert sum(r.entries for r in counts.values() if r.kept) == len(routed)
    for name in BF.KEPT:
        assert counts[name].kept


def test_profile_and_totals_agree(source):
    df, rows = source
    profile = R.bundle_profile(df).collect()
    totals = R.load_totals(df).collect()[0]
    assert totals.files_processed + totals.files_failed == totals.files_listed
    assert totals.files_processed == len(profile)
    assert totals.patients == sum(r.patients for r in profile)
    assert totals.conditions == len(BF.flattened(rows, "conditions"))
    assert totals.observations == len(BF.flattened(rows, "observations"))


def test_date_range_is_lexical(source):
    df, rows = source
    raws = [r.get("effectiveDateTime") for _, r in BF.kept_resources(rows)
            if r["resourceType"] == "Observation"]
    raws = [x for x in raws if isinstance(x, str) and x]
    got = R.observation_date_range(df).collect()[0]
    assert (got.observation_date_min, got.observation_date_max) == (min(raws), max(raws))


def test_effective_timestamp_applies_offsets(source):
    df, rows = source
    got = {(r.observation_id, r.raw): r.effective_date for r in R.effective_timestamp(df).collect()}
    for _, r in BF.kept_resources(rows):
        if r["resourceType"] == "Observation":
            raw = r.get("effectiveDateTime")
            assert got[(r.get("id"), raw)] == BF.instant(raw)


def test_reference_forms_cover_every_fact_entry(source):
    df, rows = source
    facts = [r for _, r in BF.kept_resources(rows) if r["resourceType"] != "Patient"]
    assert sum(r.entries for r in R.reference_forms(df).collect()) == len(facts)


def test_landing_files_read_from_storage(spark, tmp_path):
    # Made-up bundle files written to a temporary landing folder.
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "b" / "one.json").write_text(
        '{"entry": [{"resource": {"resourceType": "Patient", "id": "p1"}}]}')
    (tmp_path / "a" / "two.json").write_text('{"entry": [] } trailing')
    (tmp_path / "a" / "skip.ndjson").write_text("{}")
    (tmp_path / "a" / "b" / "1+1 é.json").write_text("{}")
    (tmp_path / "_late").mkdir()
    for name in ("_late/.hidden.json", "_late/_empty.json"):
        (tmp_path / name).write_text("")
    landing = read_landing(spark, str(tmp_path))
    for root in (str(tmp_path), f"file://{tmp_path}/"):
        listed = B.list_bundles(read_landing(spark, root), "a/b/")
        assert sorted(r.path for r in listed.collect()) == ["a/b/1+1 é.json", "a/b/one.json"]
    assert sorted(r.path for r in landing.collect()) == ["_late/.hidden.json", "_late/_empty.json", "a/b/1+1 é.json", "a/b/one.json", "a/two.json"]
    assert [r.patient_id for r in R.flatten_patients(landing).collect()] == ["p1"]
    assert sorted(os.path.basename(r.path) for r in R.bundle_rejects(landing).collect()) == [".hidden.json", "_empty.json", "two.json"]
    assert read_landing(spark, str(tmp_path), "nowhere/").count() == 0


def test_lineage_stamps_follow_path_order_batches(source):
    df, rows = source
    listed = sorted((r["path"] for r in BF.listed(rows)), key=lambda p: p.encode("utf-8"))
    batch_of = {p: i // 10 for i, p in enumerate(listed)}
    expected = {}
    for path, r in BF.kept_resources(rows):
        key = (BF.KEPT[r["resourceType"]], batch_of[path])
        expected[key] = expected.get(key, 0) + 1
    got = I.ingest_stamps(df, "20240201_000000_0a1b2c3d", I.IngestOptions(batch_size=10)).collect()
    assert {(r.table_name, r.batch_no): r.rows for r in got} == expected
    assert len({r.loaded_at for r in got}) == 1


def test_qc_row_matches_rules(spark, source):
    df, rows = source
    decoded = [BF.decode(r["content"]) for r in BF.listed(rows)]
    failed = sum(1 for d in decoded if d[2])
    processed = len(decoded) - failed
    n = {t: len(BF.flattened(rows, t)) for t in ("patients", "conditions", "observations")}
    totals = R.load_totals(df).collect()[0]
    row = I.qc_row(spark, "20240201_000000_0a1b2c3d", totals.files_processed, totals.files_failed,
                   {"patients": totals.patients, "conditions": totals.conditions,
                    "observations": totals.observations}, None, None, 2.0).collect()[0]
    assert (row.files_processed, row.files_failed) == (processed, failed)
    assert row.success_rate == pytest.approx(processed / (processed + failed) * 100)
    assert row.conditions_per_patient == pytest.approx(n["conditions"] / n["patients"])
    assert row.records_per_second == pytest.approx(sum(n.values()) / 2.0)


@pytest.mark.parametrize("content, is_object, entries, error", [
    ("{}", True, 0, None),
    ('{"entry":[]}', True, 0, None),
    ('{"entry":[1],"entry":[]}', True, 0, None),
    ('{"entry":null}', True, None, "entry is not a list"),
    ('{"entry":"[]"}', True, None, "entry is not a list"),
    ('{"entry":["{}"]}', True, 1, "entry is not an object"),
    ("{'entry':[]}", False, None, "content is not exactly one JSON object"),
    ('{"a":"x\ty","entry":[]}', False, None, "content is not exactly one JSON object"),
    ('{"entry":[{}],"x":}', False, None, "content is not exactly one JSON object"),
])
def test_only_strict_json_is_an_object(spark, content, is_object, entries, error):
    # Made-up file texts.
    file = spark.createDataFrame([("a.json", content)], "path string, content string")
    row = B.decode(file).select("is_object", "entry_count", "error").first()
    assert tuple(row) == (is_object, entries, error)


def test_a_bundle_of_150_mb_is_processed(spark, tmp_path):
    # A made-up bundle of many long notes.
    note = '{"resource":{"resourceType":"Observation","id":"o","note":"' + "x" * 1_000_000 + '"}}'
    (tmp_path / "large.json").write_text('{"entry":[' + ",".join([note] * 150) + "]}")
    row = B.decode(read_landing(spark, str(tmp_path))).select("is_object", "entry_count", "error").first()
    assert tuple(row) == (True, 150, None)


def test_large_resources_do_not_fail_their_file(spark, tmp_path):
    # Made-up resources: a scan of an ignored type, a patient with a very long narrative, and an ordinary one.
    long = "x" * 150_000_000
    resources = [{"resourceType": "Binary", "code": [long]}, {"resourceType": "Patient", "id": "p1", "text": {"div": long}, "deceasedDateTime": None},
                 {"resourceType": "Patient", "id": "p2", "gender": "other"}]
    (tmp_path / "scan.json").write_text(json.dumps({"entry": [{"resource": r} for r in resources]}))
    decoded = B.decode(read_landing(spark, str(tmp_path)))
    assert tuple(decoded.select("is_object", "entry_count", "error").first()) == (True, 3, None)
    rows = R.flatten_patients(read_landing(spark, str(tmp_path))).collect()
    assert sorted((r.patient_id, r.gender or "", r.deceased or False) for r in rows) == [("p1", "", True), ("p2", "other", False)]


def test_files_of_one_row_group_are_parsed_by_many_tasks(spark, tmp_path):
    at = spark.createDataFrame([(f"landing/{i}.json", "{}" * 200) for i in range(200)], "path string, content string").coalesce(1)  # made up for the test
    at.write.parquet(str(tmp_path / "files"))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")  # the scan has many tasks, but one of them has all rows
    try:
        rows = B.spread(spark.read.parquet(str(tmp_path / "files")))
        assert rows.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
