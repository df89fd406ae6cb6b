"""Histories, new cases and matched people against plain calculations. The records are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from cairn import schemas
from cairn.operators.cohorts import condition_incidence, matched_controls, patient_history
from cairn.plans import jobs

CLOCK = dt.date(2024, 2, 1)


def low(row):
    """Order values with None lowest."""
    return [(value is not None, value) if value is not None else (False,) for value in row]


def people(seed, rows=300):
    draw = random.Random(seed)
    day = lambda: draw.choice([None, dt.date(draw.randrange(2015, 2025), draw.choice([1, 2, 12]), draw.choice([1, 28]))])
    return [(f"p{draw.randrange(90)}", day(), draw.choice(["male", "female", "", None]), None, None, draw.choice(["Ely", None]), "MA", None,
             draw.choice([True, False, False, None]), draw.choice([None, None, day()]), draw.choice("rs"), dt.datetime(2024, 1, draw.randrange(1, 9)))
            for _ in range(rows)]


def courses(seed, rows=300):
    draw = random.Random(seed)
    return [(f"c{n}", draw.choice(["", "urn:uuid:"]) + f"p{draw.randrange(100)}", draw.choice(["x", "y", "é", None]), None,
             draw.choice(["active", "resolved", None]), draw.choice([None, dt.date(draw.randrange(2014, 2026), 2, draw.choice([1, 28]))]), None,
             "r", dt.datetime(2024, 1, 1)) for n in range(rows)]


def latest(rows, *ties):
    found = {}
    for row in sorted(rows, key=lambda r: low([r[11], r[10], *[r[c] for c in ties]])):
        found[row[0]] = row
    return found


def test_history_follows_each_load(spark):
    rows = people(1)
    rows += rows[:50]
    loads = defaultdict(dict)
    for row in sorted(rows, key=lambda r: low([r[10], *r[1:10]])):
        loads[row[0]][row[11]] = row[1:10]
    wanted = []
    for person, own in loads.items():
        versions = []
        for at in sorted(own):
            if not versions or versions[-1][1] != own[at]:
                versions.append((at, own[at]))
        ends = [at for at, _ in versions[1:]] + [None]
        wanted += [(person, n + 1, at, end, *values) for n, ((at, values), end) in enumerate(zip(versions, ends))]
    found = [tuple(r) for r in patient_history(spark.createDataFrame(rows, schemas.PATIENTS)).collect()]
    assert sorted(found, key=lambda r: r[:2]) == sorted(wanted, key=lambda r: r[:2]) and len(found) > 150


def test_new_cases_match_a_walk_through_every_day(spark):
    patients, conditions = people(2), courses(3)
    first = {}
    for row in conditions:
        if row[2] and row[5]:
            key = row[1].removeprefix("urn:uuid:"), row[2]
            first[key] = min(first.get(key, row[5]), row[5])
    cases, days = Counter(), Counter()
    for person, row in latest(patients, 1, 9, 8).items():
        birth, dead, died = row[1], row[8], row[9]
        if birth is None or dead and died is None:
            continue
        for code in "xyé":
            onset = first.get((person, code))
            if onset and birth <= onset < CLOCK and (died is None or onset <= died):
                cases[code, onset.year] += 1
            end, day = min(d for d in (onset, died, CLOCK) if d), birth
            while day < end:
                days[code, day.year] += 1
                day += dt.timedelta(1)
    found = condition_incidence(spark.createDataFrame(conditions, schemas.CONDITIONS), spark.createDataFrame(patients, schemas.PATIENTS)).collect()
    assert {(r.code, r.year): (r.new_cases, r.days_at_risk) for r in found} == {key: (n, days[key]) for key, n in cases.items()}
    assert all(r.rate == pytest.approx(r.new_cases * 365250 / r.days_at_risk) if r.days_at_risk else r.rate is None for r in found)


@pytest.mark.parametrize("per_case", [1, 2, 50])
def test_controls_are_alike_and_shared_evenly(spark, per_case):
    patients, conditions = people(4, 900), courses(5, 60)
    had, active = ({r[1].removeprefix("urn:uuid:") for r in conditions if r[2] == "x" and r[4] in kinds} for kinds in (("active", "resolved", None), ("active",)))
    group = {p: (r[2], r[1].year) for p, r in latest(patients, 1, 2, 8).items() if r[1] and r[2] is not None and not r[8]}
    found = matched_controls(spark.createDataFrame(patients, schemas.PATIENTS), spark.createDataFrame(conditions, schemas.CONDITIONS), "x", per_case).collect()
    assert {r.patient_id: (r.gender, r.birth_year) for r in found} == {p: g for p, g in group.items() if p in active}
    used, sizes = [c for r in found for c in r.controls], defaultdict(list)
    for r in found:
        assert all(group[c] == (r.gender, r.birth_year) and c not in had for c in r.controls)
        sizes[r.gender, r.birth_year].append(len(r.controls))
    assert len(set(used)) == len(used) > 0
    for key, own in sizes.items():
        free = sum(g == key and p not in had for p, g in group.items())
        assert sum(own) == min(free, len(own) * per_case) and max(own) - min(own) <= 1


def test_empty_tables(spark):
    patients, conditions = spark.createDataFrame([], schemas.PATIENTS), spark.createDataFrame([], schemas.CONDITIONS)
    assert not patient_history(patients).count() + condition_incidence(conditions, patients).count() + matched_controls(patients, conditions).count()


def test_current_versions_are_the_latest_rows(spark, table_dir):
    history, now = jobs.patient_history(spark, table_dir), jobs.patients_latest(spark, table_dir).drop("run_id", "loaded_at")
    current = history.where("valid_to is null").select(*now.columns)
    assert current.exceptAll(now).count() == now.exceptAll(current).count() == 0
