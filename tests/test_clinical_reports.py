"""Clinical reports on small made-up tables, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from cairn.operators import analytics

PATIENTS = "patient_id string, birth_date date, gender string, race string, city string, state string, deceased boolean"
CONDITIONS = "patient_id string, code string, code_display string, clinical_status string"
OBSERVATIONS = ("observation_id string, patient_id string, code string, code_display string, category string, "
                "value_quantity double, value_unit string, effective_date timestamp")
BORN = dt.date(1954, 6, 1)  # 70 at the reports' clock


def people(spark, ids, deceased=None):
    return spark.createDataFrame([(i, BORN, "male" if n % 2 else "female", "r", "c", "s", deceased) for n, i in enumerate(ids)], PATIENTS)


def test_prevalence_counts_patients_and_rounds_half_up(spark):
    patients = people(spark, [f"p{n}" for n in range(8000)])
    rows = [(f"p{n}", "c1", "One", "active") for n in range(46)] * 2 + [(f"urn:uuid:p{n}", "c1", "One", "active") for n in range(46, 56)]
    rows += [("p1", "c2", "Two", "active")] + [(f"p{n}", "c3", "Three", "resolved") for n in range(20)]
    conditions = spark.createDataFrame(rows, CONDITIONS)
    found = analytics.condition_prevalence(conditions, patients).collect()
    assert [tuple(r) for r in found] == [("c1", "One", 46, 0.58, 70.0, 23, 23)]  # 46 of 8,000 is 0.575 %
    assert [r.patient_count for r in analytics.condition_prevalence(conditions, patients, strip_urn=True).collect()] == [56]


def test_abnormal_labs_are_scored_against_their_group(spark):
    row = lambda n, value, unit="mol/L": (f"o{n:03}", "p", "k", "Lab", "laboratory", value, unit, None)
    tiny = [row(n, 4e-12 if n % 2 else 6e-12) for n in range(98)] + [row(98, 50e-12), row(99, -40e-12)]
    observations = spark.createDataFrame(tiny + [row(n, 1000.0 + n, "mg") for n in range(100, 150)], OBSERVATIONS)
    base = {r.value_unit: r for r in analytics.lab_baselines(observations).collect()}
    assert abs(base["mol/L"].mean_val - 5e-12) < 1e-20 and base["mg"].mean_val == 1124.5
    by_unit = analytics.abnormal_labs(observations, match_unit=True).collect()
    assert [(r.value, r.flag, r.z_score) for r in by_unit] == [(50e-12, "HIGH", 6.95), (-40e-12, "LOW", -6.95)]  # 45 / sqrt((98 + 2 * 45**2) / 99)
    # Without the unit, the 50 values in mg are also far from the other baseline, and the 100 tiny ones from that in mg.
    assert analytics.abnormal_labs(observations, top=None).count() == 152


def test_risk_tiers(spark):
    patients = people(spark, ["high", "medium", "low", "none"]).union(people(spark, ["dead"], True))
    burden = {"high": 5, "medium": 3, "low": 2, "dead": 9}
    conditions = spark.createDataFrame([(p, f"c{n}", f"C{n}", "active") for p, count in burden.items() for n in range(count)], CONDITIONS)
    vital = lambda value, day: ("o", "high", analytics.SYSTOLIC_BP, "BP", "vital-signs", value, "mm", dt.datetime(2023, day, 1))
    observations = spark.createDataFrame([vital(120.0, 6), vital(150.0, 7), vital(190.0, 1)], OBSERVATIONS)
    full = {r.patient_id: r for r in analytics.risk_cohort(patients, conditions, observations, top=None).collect()}
    assert {p: (r.condition_count, r.risk_tier) for p, r in full.items()} == {
        "high": (5, "HIGH"), "medium": (3, "MEDIUM"), "low": (2, "LOW"), "none": (None, "LOW")}
    assert full["high"].last_systolic_bp == 150.0 and full["low"].last_systolic_bp is None
    assert [r.patient_id for r in analytics.risk_cohort(patients, conditions, observations, top=2).collect()] == ["high", "medium"]


def test_active_conditions_count_once_per_patient(spark):
    rows = [("a", "c1", "One", "active")] * 3 + [("a", "c2", "Two", "resolved"), ("b", "c1", "One", "Active"), ("x", "c1", "One", "active"), ("b", "c3", None, "active")]
    found = analytics.active_patient_conditions(spark.createDataFrame(rows, CONDITIONS), people(spark, ["a", "b"])).collect()
    assert sorted((r.patient_id, r.code) for r in found) == [("a", "c1"), ("b", "c3")]
    assert {(r.patient_id, r.gender, r.race) for r in found} == {("a", "female", "r"), ("b", "male", "r")}
