"""Hand-made bundles for the tricky rules (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cairn.operators import bundle_reports as R

# A made-up bundle exercising choice fields, list positions and references.
EDGE = {"resourceType": "Bundle", "entry": [
    {"resource": {"resourceType": "Patient", "id": "p1", "birthDate": "1959-12-31",
                  "gender": "female",
                  "address": [{"city": "Alder", "state": "TN", "postalCode": "03701"},
                              {"city": "Birch"}],
                  "extension": [
                      {"url": "x/us-core-race",
                       "extension": [{"url": "text", "valueString": "Earlier"}]},
                      {"url": "x/us-core-race", "extension": [
                          {"url": "ombCategory"}, {"url": "text", "valueString": "Asian"},
                          {"url": "text", "valueString": "Later"}]},
                      {"url": "x/us-core-ethnicity", "extension": []}]}},
    {"resource": {"resourceType": "Patient", "id": "p2", "address": [],
                  "deceasedDateTime": "2020-01-01T23:30:00-06:00", "deceasedBoolean": False}},
    {"resource": {"resourceType": "Patient", "id": "p3", "deceasedDateTime": None}},
    {"resource": {"resourceType": "Condition", "id": "c1",
                  "subject": {"reference": "Patient/p1"},
                  "code": {"coding": [{"code": "C1", "display": "First"}, {"code": "C2"}]},
                  "clinicalStatus": {"coding": [{"code": "active"}]},
                  "onsetDateTime": "2015-06-01T10:00:00Z"}},
    {"resource": {"resourceType": "Condition", "id": "c2",
                  "subject": {"reference": "urn:uuid:p1"}, "code": {"coding": []},
                  "onsetDateTime": ""}},
    {"resource": {"resourceType": "Condition", "id": "c3",
                  "subject": {"reference": "Patient/p1/_history/2"}}},
    {"resource": {"resourceType": "Observation", "id": "o1",
                  "subject": {"reference": "Patient/p1"},
                  "category": [{"coding": [{"code": "vital-signs"}]}],
                  "code": {"coding": [{"code": "8867-4", "display": "Heart rate"}]},
                  "valueQuantity": {"value": 72, "unit": "/min"}, "valueString": "hidden",
                  "effectiveDateTime": "2020-01-01T23:30:00-06:00"}},
    {"resource": {"resourceType": "Observation", "id": "o2",
                  "subject": {"reference": "Patient/p1"},
                  "valueCodeableConcept": {"coding": [{"display": "Never smoked"}]},
                  "effectiveDateTime": "2020-01-02T01:00:00Z"}},
    {"resource": {"resourceType": "Observation", "id": "o3",
                  "subject": {"reference": "Patient/p1"},
                  "component": [{"code": {"coding": [{"code": "8480-6"}]},
                                 "valueQuantity": {"value": 130}}]}},
    {"resource": {"resourceType": "AllergyIntolerance", "id": "a1", "category": ["food"]}},
    {"resource": {"resourceType": "Encounter", "id": "e1", "subject": "text"}},
    {"fullUrl": "entry-without-a-resource"},
]}

GOOD_PATIENT = {"resourceType": "Patient", "id": "px"}

# Made-up files: name -> content.
FILES = {
    "in/a/edge.json": json.dumps(EDGE),
    "in/b/pretty.json": json.dumps({"entry": [{"resource": GOOD_PATIENT}]}, indent=2),
    "in/empty-bundle.json": '{"resourceType": "Bundle", "entry": []}',
    "in/no-entry.json": "{}",
    "in/zero.json": "",
    "in/blank.json": "  \n ",
    "in/truncated.json": '{"entry": [{"resource": ',
    "in/junk.json": '{"entry": []}\n}garbage',
    "in/bracket.json": '{"entry": []}]',
    "in/array.json": '[{"entry": []}]',
    "in/two.json": '{"entry": []} {"entry": []}',
    "in/code-text.json": json.dumps({"entry": [
        {"resource": GOOD_PATIENT},
        {"resource": {"resourceType": "Condition", "id": "cx", "code": "x"}}]}),
    "in/null-subject.json": json.dumps({"entry": [
        {"resource": {"resourceType": "Observation", "id": "ox", "subject": None}}]}),
    "in/entry-object.json": json.dumps({"entry": {"resource": GOOD_PATIENT}}),
    "in/resource-text.json": json.dumps({"entry": [{"resource": "Patient"}]}),
    "in/address-text.json": json.dumps({"entry": [
        {"resource": {"resourceType": "Patient", "id": "pz", "address": "nowhere"}}]}),
    "in/ignored-shapes.json": json.dumps({"entry": [
        {"resource": {"resourceType": "Claim", "code": "text", "category": "x"}},
        {"resource": {"resourceType": "patient", "address": 5}}]}),
    "in/upper.JSON": "{}",
    "in/data.ndjson": "{}",
    "in/tmp.json.tmp": "{}",
    "in/_hidden.json": '{"entry": [{"resource": {"resourceType": "Patient", "id": "ph"}}]}',
}

FAILED = {"in/zero.json", "in/blank.json", "in/truncated.json", "in/junk.json", "in/bracket.json",
          "in/array.json", "in/two.json", "in/code-text.json", "in/null-subject.json",
          "in/entry-object.json", "in/resource-text.json", "in/address-text.json"}


@pytest.fixture(scope="module")
def bundles(spark):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(p, at, c) for p, c in FILES.items()]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, content string")


def test_listing_keeps_hidden_names_and_drops_other_suffixes(bundles):
    listed = {r.path for r in R.bundle_scan(bundles).collect()}
    assert "in/_hidden.json" in listed and "in/zero.json" in listed
    assert not {"in/upper.JSON", "in/data.ndjson", "in/tmp.json.tmp"} & listed


def test_each_failure_kind_is_set_aside(bundles):
    assert {r.path for r in R.bundle_rejects(bundles).collect()} == FAILED


def test_decode_reports_object_and_entries(bundles):
    got = {r.path: (r.is_object, r.entry_count) for r in R.bundle_decode(bundles).collect()}
    assert got["in/no-entry.json"] == (True, 0)
    assert got["in/empty-bundle.json"] == (True, 0)
    assert got["in/array.json"] == (False, None)
    assert got["in/junk.json"] == (False, None)
    assert got["in/entry-object.json"] == (True, None)
    assert got["in/a/edge.json"] == (True, 12)


def test_failed_file_gives_no_rows(bundles):
    ids = {r.patient_id for r in R.flatten_patients(bundles).collect()}
    assert "px" in ids and "ph" in ids and "pz" not in ids
    assert {r.condition_id for r in R.flatten_conditions(bundles).collect()} == {"c1", "c2", "c3"}


def test_patient_rules(bundles):
    p = {r.patient_id: r for r in R.flatten_patients(bundles).collect()}
    assert p["p1"].race == "Asian" and p["p1"].ethnicity is None
    assert (p["p1"].city, p["p1"].state, p["p1"].postal_code) == ("Alder", "TN", "03701")
    assert p["p1"].birth_date == dt.date(1959, 12, 31)
    assert p["p2"].deceased is True and p["p2"].deceased_date == dt.date(2020, 1, 1)
    assert p["p2"].city is None
    assert p["p3"].deceased is True and p["p3"].deceased_date is None
    assert p["p1"].deceased is None


def test_condition_rules(bundles):
    c = {r.condition_id: r for r in R.flatten_conditions(bundles).collect()}
    assert (c["c1"].patient_id, c["c1"].code, c["c1"].code_display) == ("p1", "C1", "First")
    assert c["c1"].clinical_status == "active" and c["c1"].onset_date == dt.date(2015, 6, 1)
    assert c["c2"].patient_id == "urn:uuid:p1" and c["c2"].code is None
    assert c["c2"].onset_date is None
    assert c["c3"].patient_id == "2"


def test_observation_rules(bundles):
    o = {r.observation_id: r for r in R.flatten_observations(bundles).collect()}
    assert (o["o1"].value_quantity, o["o1"].value_unit, o["o1"].value_string) == (72.0, "/min", None)
    assert o["o1"].effective_date == dt.datetime(2020, 1, 2, 5, 30)
    assert o["o1"].category == "vital-signs"
    assert o["o2"].value_string == "Never smoked" and o["o2"].value_quantity is None
    assert o["o3"].value_quantity is None and o["o3"].code is None


def test_date_range_is_text_order_not_time_order(bundles):
    r = R.observation_date_range(bundles).collect()[0]
    assert r.observation_date_min == "2020-01-01T23:30:00-06:00"
    assert r.observation_date_max == "2020-01-02T01:00:00Z"


def test_profile_counts_ignored_entries(bundles):
    p = {r.path: r for r in R.bundle_profile(bundles).collect()}
    edge = p["in/a/edge.json"]
    assert (edge.patients, edge.conditions, edge.observations, edge.ignored) == (3, 3, 3, 3)
    assert p["in/no-entry.json"].ignored == 0


def test_violations_flag_bad_dates_and_missing_ids(spark):
    # Made-up bundle: a bare year birth date, an invalid onset and a missing subject.
    doc = {"entry": [
        {"resource": {"resourceType": "Patient", "id": "p", "birthDate": "1980"}},
        {"resource": {"resourceType": "Condition", "id": "c", "onsetDateTime": "2020-02-30"}},
        {"resource": {"resourceType": "Observation", "id": "o", "subject": {},
                      "effectiveDateTime": "yesterday"}}]}
    df = spark.createDataFrame([("v.json", dt.datetime(2024, 1, 1), json.dumps(doc))],
                               "path string, modified_at timestamp, content string")
    got = {(r.table_name, r.column_name, r.violation): r.rows
           for r in R.schema_violations(df).collect()}
    assert got == {("patients", "birth_date", "bad_date"): 1,
                   ("conditions", "patient_id", "missing"): 1,
                   ("conditions", "onset_date", "bad_date"): 1,
                   ("observations", "patient_id", "missing"): 1,
                   ("observations", "effective_date", "bad_timestamp"): 1}
