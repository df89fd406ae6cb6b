"""Courses and pairs of conditions against plain calculations. The conditions are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

from cairn import schemas
from cairn.operators.courses import comorbidity_pairs, condition_resolution_time, reading_trends

CLOCK = dt.date(2024, 2, 1)


def made_up(seed, rows=400):
    draw = random.Random(seed)
    day = lambda: draw.choice([None, CLOCK - dt.timedelta(draw.choice([0, 10, 10, 50, 365, 366, 900, -5]))])
    return [(f"c{draw.randrange(300)}", f"p{draw.randrange(40)}", draw.choice(["x", "y", "Z", "é", None]), None, draw.choice(["active", "Active", "resolved", None]),
             day(), day(), "r", dt.datetime(2024, 1, draw.randrange(1, 28))) for _ in range(rows)]


def kaplan_meier(rows):
    low = (dt.date.min, dt.date.min, "")
    latest = {}
    for row in rows:
        order = (row[8], row[7], *[x if x is not None else y for x, y in zip((row[6], row[5], row[2]), low)])
        latest[row[0]] = max(latest.get(row[0], (order, row)), (order, row), key=lambda x: x[0])
    courses = defaultdict(list)
    for _, row in latest.values():
        code, onset, end = row[2], row[5], row[6]
        if code is not None and onset is not None and onset <= CLOCK and (end is None or end >= onset):
            over = end is not None and end <= CLOCK
            courses[code].append((((end if over else CLOCK) - onset).days, over))
    out = {}
    for code, found in courses.items():
        share, median, year = 1.0, None, 1.0
        for u in sorted({days for days, over in found if over}):
            share *= 1 - sum(d == u and over for d, over in found) / sum(d >= u for d, _ in found)
            median = u if median is None and share <= 0.5 + 1e-9 else median
            year = share if u <= 365 else year
        out[code] = (len(found), sum(over for _, over in found), median, round(year, 9))
    return out


def test_courses_match_a_plain_estimate(spark):
    rows = made_up(1)
    tied = [(f"t{n}", "p", "half", None, None, dt.date(2023, 1, 1), dt.date(2023, 1, 1 + 5 * (n < 2)) if n < 2 else None, "r", dt.datetime(2024, 1, 1)) for n in range(4)]
    found = condition_resolution_time(spark.createDataFrame(rows + tied, schemas.CONDITIONS)).collect()
    got = {r.code: (r.conditions, r.resolved, r.median_days, round(r.open_after_year, 9)) for r in found}
    assert got == kaplan_meier(rows + tied) and got["half"] == (4, 2, 5, 0.5)


def test_pairs_match_a_count_of_every_patient(spark):
    rows = made_up(2)
    codes = defaultdict(set)
    for row in rows:
        if row[4] == "active" and row[2] is not None:
            codes[row[1]].add(row[2])
    pairs = Counter(pair for own in codes.values() for pair in combinations(sorted(own), 2))
    alone = Counter(code for own in codes.values() for code in own)
    found = comorbidity_pairs(spark.createDataFrame(rows, schemas.CONDITIONS)).collect()
    assert {tuple(r)[:5] for r in found} == {(a, b, n, alone[a], alone[b]) for (a, b), n in pairs.items()}
    assert all(abs(r.lift - r.patients_both * len(codes) / (r.patients_a * r.patients_b)) < 1e-12 for r in found)
    assert comorbidity_pairs(spark.createDataFrame([], schemas.CONDITIONS)).count() == 0


def test_trends_match_a_line_through_the_readings(spark):
    draw, rows = random.Random(4), []
    for n in range(200):
        at = draw.choice([None, dt.datetime(2023, draw.randrange(1, 13), 1, draw.randrange(24)), dt.datetime(2024, 3, 1)])
        rows.append((f"o{n}", draw.choice(["p", "urn:uuid:p", "q"]), draw.choice(["x", "y", None]), None, None, draw.choice([1.5, 2.0, 9.0, None, float("nan"), float("inf")]),
                     draw.choice(["u", None]), None, at, "r", dt.datetime(2024, 1, 1)))
    groups = defaultdict(list)
    for r in rows:
        if r[2] and r[8] and r[8].date() <= CLOCK and r[5] in (1.5, 2.0, 9.0):
            groups[r[1].removeprefix("urn:uuid:"), r[2], r[6]].append(((r[8] - dt.datetime(2024, 2, 1)).total_seconds() / 86400 / 365.25, r[5]))
    wanted = {}
    for key, own in groups.items():
        x, y = (sum(v) / len(own) for v in zip(*own))
        if len({at for at, _ in own}) > 1:
            wanted[key] = (len(own), sum((a - x) * (b - y) for a, b in own) / sum((a - x) ** 2 for a, _ in own))
    older = [(*r[:5], 77.0, *r[6:10], dt.datetime(2023, 1, 1)) for r in rows]
    found = {tuple(r)[:3]: (r.readings, r.change_per_year) for r in reading_trends(spark.createDataFrame(rows + older, schemas.OBSERVATIONS)).collect()}
    assert found.keys() == wanted.keys() and all(found[k][0] == n and abs(found[k][1] - slope) < 1e-6 for k, (n, slope) in wanted.items())
