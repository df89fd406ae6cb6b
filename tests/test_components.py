"""Readings inside panel observations, in expected and in unexpected shapes. The bundle is made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from cairn.operators import bundle_reports, flatten


def test_components_keep_their_number_and_never_fail_a_file(spark):
    code = {"coding": [{"code": "8480-6", "display": "Systolic"}, "odd"]}
    lists = [
        [{"code": code, "valueQuantity": {"value": 120, "unit": "mm[Hg]"}, "valueString": "hidden"}, "text", None, {"code": "text", "valueQuantity": 5, "valueString": "x"}],
        [{"code": {"coding": []}, "valueString": "high"}, {"valueCodeableConcept": {"coding": [{"display": "Yes"}]}}, {"code": 7, "valueCodeableConcept": "Yes"}],
        {"code": code}, None, "text", []]
    entries = [{"resource": {"resourceType": "Observation", "id": f"o{n}", "subject": {"reference": "Patient/p"}, "effectiveDateTime": "2024-01-01", "component": c}}
               for n, c in enumerate(lists)] + [{"resource": {"resourceType": "Condition", "component": [{}]}}]
    files = spark.createDataFrame([("a.json", dt.datetime(2024, 1, 1), json.dumps({"entry": entries}))], "path string, modified_at timestamp, content string")
    rows = flatten.component_rows(bundle_reports.kept(files)).collect()
    assert sorted((r.observation_id, r.component_no, r.code, r.code_display, r.value_quantity, r.value_unit, r.value_string) for r in rows) == [
        ("o0", 1, "8480-6", "Systolic", 120.0, "mm[Hg]", None), ("o0", 4, None, None, None, None, None),
        ("o1", 1, None, None, None, None, "high"), ("o1", 2, None, None, None, None, "Yes"), ("o1", 3, None, None, None, None, None)]
    assert {(r.patient_id, r.effective_date) for r in rows} == {("p", dt.datetime(2024, 1, 1))}
