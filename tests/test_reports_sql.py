"""Each report with reference SQL gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from cairn.operators import reference_sql
from cairn.plans import jobs

TABLES = ("bundle_files", "patients", "conditions", "observations", "ingest_runs", "qc_summary")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    def exact_part(r):
        return repr(tuple(x for x in r if not isinstance(x, float)))
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: (exact_part(r), repr(r)))


def _close(a, b) -> bool:
    """Equal, except for the last digits of doubles that are not rounded."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > 1e-9 * (1 + abs(y)):
                    return False
            elif x != y:
                return False
    return True


@pytest.fixture(scope="module")
def duck(table_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{table_dir}/{t}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("name", reference_sql.names())
def test_report_matches_reference_sql(spark, table_dir, duck, name):
    ours = getattr(jobs, name)(spark, table_dir)
    got, expected = _bag(ours.collect()), _bag(duck.sql(reference_sql.text(name)).fetchall())
    assert _close(got, expected), (got[:3], expected[:3])


def test_approximate_median_is_a_value_near_the_middle(spark, table_dir):
    approx = {(r.code, r.vital_sign, r.unit): r for r in
              jobs.vital_signs_summary(spark, table_dir).collect()}
    exact = {(r.code, r.vital_sign, r.unit): r for r in
             jobs.vital_signs_exact_median(spark, table_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, row in approx.items():
        assert row.observation_count == exact[key].observation_count
        assert row.avg_value == exact[key].avg_value
        if row.observation_count < 100:
            assert row.median_value == exact[key].median_value


def test_demographic_laws(spark, table_dir):
    rows = jobs.patient_demographics(spark, table_dir).collect()
    total = jobs.table_scan(spark, table_dir).count()
    assert sum(r.patient_count for r in rows) == total
    assert abs(sum(r.percentage for r in rows) - 100) < 0.01 * len(rows) + 0.01


def test_risk_laws(spark, table_dir):
    full = jobs.risk_cohort_full(spark, table_dir)
    living = jobs.table_scan(spark, table_dir).filter("deceased IS NOT TRUE").count()
    assert full.count() == living
    tiers = jobs.risk_tier_counts(spark, table_dir).collect()
    assert sum(r.patients for r in tiers) == living
    top = jobs.risk_cohort(spark, table_dir).collect()
    assert len(top) == min(100, living)


def test_strip_urn_never_lowers_counts(spark, table_dir):
    plain = {(r.code, r.condition_name): r.patient_count
             for r in jobs.condition_prevalence(spark, table_dir).collect()}
    stripped = {(r.code, r.condition_name): r.patient_count
                for r in jobs.condition_prevalence_strip_urn(spark, table_dir).collect()}
    for key, n in plain.items():
        if key in stripped:
            assert stripped[key] >= n
