"""Report boundary cases on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cairn import schemas
from cairn.operators import analytics

AS_OF = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
LOADED = dt.datetime(2024, 1, 1)


def _patients(spark, rows):
    full = [(pid, birth, gender, None, None, None, None, None, deceased, None, "r", LOADED)
            for pid, birth, gender, deceased in rows]
    return spark.createDataFrame(full, schemas.struct("patients"))


def _conditions(spark, rows):
    full = [(f"c{i}", pid, code, display, status, None, None, "r", LOADED)
            for i, (pid, code, display, status) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.struct("conditions"))


def _observations(spark, rows):
    full = [(f"o{i}", pid, code, None, category, value, "u", None, when, "r", LOADED)
            for i, (pid, code, category, value, when) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.struct("observations"))


def test_prevalence_group_without_ages_has_null_mean(spark):
    # Made-up rows: ten patients with no birth date share one active code.
    patients = _patients(spark, [(f"p{i}", None, "male", None) for i in range(10)])
    conditions = _conditions(spark, [(f"p{i}", "X", "Ex", "active") for i in range(10)])
    rows = analytics.condition_prevalence(conditions, patients, AS_OF).collect()
    assert [(r.code, r.patient_count, r.avg_patient_age, r.male_count) for r in rows] == \
        [("X", 10, None, 10)]


def test_prevalence_threshold_is_inclusive(spark):
    patients = _patients(spark, [(f"p{i}", dt.date(1990, 1, 1), "female", None)
                                 for i in range(10)])
    rows = ([(f"p{i}", "TEN", "Ten", "active") for i in range(10)]
            + [(f"p{i}", "NINE", "Nine", "active") for i in range(9)]
            + [("p0", "TEN", "Ten", "Active")])
    out = analytics.condition_prevalence(_conditions(spark, rows), patients, AS_OF).collect()
    assert [r.code for r in out] == ["TEN"]


def test_risk_tier_boundaries(spark):
    # Made-up patients: five active codes at 65 (born 1959-12-31) and at 64 (born 1960-01-01).
    patients = _patients(spark, [("old", dt.date(1959, 12, 31), "f", None),
                                 ("young", dt.date(1960, 1, 1), "f", False),
                                 ("dead", dt.date(1950, 1, 1), "m", True),
                                 ("none", None, "m", None)])
    codes = [(pid, f"K{k}", f"Name {k}", "active") for pid in ("old", "young") for k in range(5)]
    out = {r.patient_id: r for r in analytics.risk_cohort(
        patients, _conditions(spark, codes), _observations(spark, []), AS_OF).collect()}
    assert set(out) == {"old", "young", "none"}
    assert out["old"].risk_tier == "HIGH" and out["old"].age == 65
    assert out["young"].risk_tier == "MEDIUM"
    assert out["none"].risk_tier == "LOW" and out["none"].condition_count is None


def test_twelve_codes_keep_count_and_ten_names(spark):
    rows = [("p", f"K{k:02d}", f"Name {k:02d}", "active") for k in range(12)]
    burden = analytics.condition_burden(_conditions(spark, rows)).collect()[0]
    assert burden.condition_count == 12
    assert burden.conditions == [f"Name {k:02d}" for k in range(10)]


def test_vitals_are_maxima_from_the_lookback_start(spark):
    exactly = dt.datetime(2023, 2, 1)
    obs = _observations(spark, [
        ("p", "8867-4", "vital-signs", 120.0, dt.datetime(2023, 6, 1)),
        ("p", "8867-4", "vital-signs", 70.0, dt.datetime(2024, 1, 20)),
        ("p", "8480-6", "vital-signs", 150.0, exactly),
        ("p", "8480-6", "vital-signs", 190.0, dt.datetime(2023, 1, 31, 23, 59)),
        ("p", "8310-5", "vital-signs", 37.0, dt.datetime(2025, 1, 1)),
    ])
    r = analytics.recent_vitals(obs, AS_OF).collect()[0]
    assert (r.last_heart_rate, r.last_systolic_bp, r.last_temp_c) == (120.0, 150.0, 37.0)
    assert r.last_vital_date == dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("n_rows, expected", [(49, 0), (50, 1)])
def test_lab_baseline_needs_fifty_rows(spark, n_rows, expected):
    obs = _observations(spark, [("p", "L", "laboratory", float(i), None) for i in range(n_rows)])
    assert analytics.lab_baselines(obs).count() == expected


def test_identical_lab_values_give_no_outliers(spark):
    obs = _observations(spark, [("p", "L", "laboratory", 5.0, None) for _ in range(60)])
    assert analytics.abnormal_labs(obs).count() == 0


def test_exact_median_is_the_lower_median(spark):
    obs = _observations(spark, [("p", "V", "vital-signs", float(v), None) for v in (4, 1, 3, 2)])
    row = analytics.vital_signs_exact_median(obs).collect()[0]
    assert row.median_value == 2.0 and row.std_dev == pytest.approx(1.29, abs=0.01)
    single = _observations(spark, [("p", "V", "vital-signs", 7.0, None)])
    assert analytics.vital_signs_exact_median(single).collect()[0].std_dev is None


@pytest.mark.parametrize("n", [50_000, 50_001])
def test_exact_median_on_a_large_group_uses_the_band(spark, n):
    values = (spark.range(n).select(F.lit("g").alias("g"),
                                    (F.hash("id") % 100_000).cast("double").alias("v")))
    got = analytics.exact_lower_median(values, ["g"], "v").collect()
    ordered = sorted(r.v for r in values.collect())
    assert [r.v for r in got] == [ordered[(n + 1) // 2 - 1]]


def test_mean_of_huge_values_falls_back_instead_of_failing(spark):
    # Made-up heavy-tailed values: one far beyond the decimal range.
    obs = _observations(spark, [("p", "V", "vital-signs", v, None) for v in (1.0, 3.0, 1e30)])
    row = analytics.vital_signs_summary(obs).collect()[0]
    assert row.avg_value == pytest.approx((1.0 + 3.0 + 1e30) / 3)
    small = _observations(spark, [("p", "V", "vital-signs", v, None) for v in (0.1, 0.2, 0.3)])
    assert analytics.vital_signs_summary(small).collect()[0].avg_value == 0.2
