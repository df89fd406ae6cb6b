"""Property tests of the scalar rules against their plain-Python statements."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cairn.functions import calc, fhir

from . import bruteforce as BF

REFERENCE = st.lists(st.one_of(
    st.none(), st.text(alphabet="Patient/_histoy0123:urn", max_size=24),
    st.builds(lambda a, b: f"Patient/{a}/_history/{b}", st.text("abc", max_size=4),
              st.integers(0, 9))), min_size=1, max_size=40)

DATE_TEXT = st.lists(st.one_of(
    st.none(), st.just(""), st.just("1980"),
    st.dates(dt.date(1, 1, 1), dt.date(9999, 12, 31)).map(lambda d: d.strftime("%Y-%m-%d")),
    st.builds(lambda d, t, z: f"{d:%Y-%m-%d}T{t:%H:%M:%S}{z}",
              st.dates(dt.date(1900, 1, 1), dt.date(2100, 1, 1)), st.times(),
              st.sampled_from(["", "Z", "+00:00", "-06:00", "+05:30", ".123Z", ".5-03:00"])),
    st.text(alphabet="0123456789-T:Z+", max_size=26)), min_size=1, max_size=40)

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _evaluate(spark, values, expression):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.out for r in df.select("i", expression(F.col("s")).alias("out")).orderBy("i").collect()]


@SETTINGS
@given(values=REFERENCE)
def test_reference_id(spark, values):
    assert _evaluate(spark, values, fhir.reference_id) == [BF.reference_id(v) for v in values]


@SETTINGS
@given(values=DATE_TEXT)
def test_date_prefix(spark, values):
    assert _evaluate(spark, values, fhir.date_prefix) == [BF.date_prefix(v) for v in values]


@SETTINGS
@given(values=DATE_TEXT)
def test_iso_timestamp(spark, values):
    assert _evaluate(spark, values, fhir.iso_timestamp) == [BF.instant(v) for v in values]


@SETTINGS
@given(values=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=30))
def test_rounding_is_half_away_from_zero_on_the_scaled_value(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = [r.r for r in df.select("i", calc.round_half_away(F.col("x"), 2).alias("r"))
           .orderBy("i").collect()]

    def expected(x):
        scaled = x * 100.0
        whole = int(abs(scaled) + 0.5) if abs(scaled) % 1 != 0.5 else int(abs(scaled)) + 1
        return (whole if scaled >= 0 else -whole) / 100.0

    assert got == [expected(v) for v in values]
