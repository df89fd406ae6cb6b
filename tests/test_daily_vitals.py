"""The streamed summary against a plain one, in other orders and after a restart. The readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from math import fsum

import pytest

from cairn import schemas
from cairn.session import scratch_path
from cairn.streaming.daily_vitals import follow, read_summary


def readings(seed=3):
    draw = random.Random(seed)
    return [(f"o{n}", draw.choice(["p", "q"]), draw.choice(["hr", "bp", None]), None, draw.choice(["vital-signs"] * 4 + ["Vital-Signs", None]),
             draw.choice([0.1, 0.2, 0.3, 1e17, -7.25, None]), draw.choice(["/min", None]), None,
             draw.choice([None] + [dt.datetime(1990 + 20 * draw.randrange(3), 1, 1 + draw.randrange(2), draw.randrange(24))] * 9), "r", dt.datetime(2024, 1, 1)) for n in range(300)]


def plain(rows):
    groups = {}
    for r in rows:
        if r[4] == "vital-signs" and None not in (r[2], r[5], r[8]):
            groups.setdefault((r[1], r[2], r[6], r[8].date()), []).append((r[8], r[5]))
    return {key: (len(v), min(x for _, x in v), fsum(x for _, x in v) / len(v), max(x for _, x in v), max(v)[1]) for key, v in groups.items()}


def test_arrival_order_batches_and_restarts_do_not_show(spark):
    rows, results = readings(), []
    for files, per_trigger in ((5, 1), (2, 2)):
        arrivals, table, checkpoint = (scratch_path(spark, name) for name in ("arrivals", "vitals", "checkpoint"))
        assert read_summary(spark, table).count() == 0
        for some in (rows[:150], rows[150:]):  # the stream stops in between
            spark.createDataFrame(some, schemas.OBSERVATIONS).repartition(files).write.mode("append").parquet(arrivals)
            follow(spark, arrivals, table, checkpoint, per_trigger).awaitTermination()
        results.append({tuple(r)[:4]: tuple(r)[4:] for r in read_summary(spark, table).collect()})
        rows = rows[::-1]
    assert results[0] == results[1]
    wanted = plain(rows)
    assert results[0].keys() == wanted.keys()
    for key, values in wanted.items():
        assert results[0][key] == pytest.approx(values)
