"""People over time: their changing records, how often conditions begin, and comparable people for a study."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions import calc, fhir
from cairn.operators.ordinal import with_row_number
from cairn.operators.quality import latest_rows


def patient_history(patients: DataFrame) -> DataFrame:
    """One row per version of a patient's record, with the time from which and until which it held.

    Loads that change nothing extend the version before them; a return to old
    values is a new version. Of rows loaded at the same time one counts: the
    greatest ``run_id``, then the greatest other values. Repeated rows are
    combined before the shuffle, so a patient weighs as much as the moments at
    which they were loaded.
    """
    values = [c for c in patients.columns if c not in ("patient_id", "run_id", "loaded_at")]
    one = patients.groupBy("patient_id", "loaded_at").agg(F.max(F.struct("run_id", *values)).alias("row"))
    loads = one.select("patient_id", "loaded_at", F.struct(*[F.col("row")[c].alias(c) for c in values]).alias("now"))
    order = Window.partitionBy("patient_id").orderBy("loaded_at")
    before = loads.withColumn("before", F.lag("now").over(order))
    opened = before.where(~F.col("now").eqNullSafe(F.col("before")))
    return opened.select("patient_id", F.row_number().over(order).alias("version_no"), F.col("loaded_at").alias("valid_from"),
                         F.lead("loaded_at").over(order).alias("valid_to"), "now.*")


def _next_year(year: Column) -> Column:
    return F.make_date(year + 1, F.lit(1), F.lit(1))


def _days_by_year(spans: DataFrame, keys: list[str], last: Column) -> DataFrame:
    """Days of all spans (``start`` until before ``end``) in each calendar year up to ``last``, by ``keys``.

    A start adds the rest of its year and every later year, an end takes them
    away again. So spans are first counted by year, and only those counts are
    carried forward.
    """
    edges = spans.where("start < end").select(*keys, F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("n")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("n")))).alias("edge"))
    day, n = F.col("edge.day"), F.col("edge.n")
    changes = edges.groupBy(*keys, F.year(day).alias("since")).agg(
        F.sum(n).alias("n"), F.sum(n * F.date_diff(_next_year(F.year(day)), day)).alias("rest"))
    years = changes.select("*", F.explode(F.sequence("since", last)).alias("year"))
    whole = F.col("n") * F.date_diff(_next_year(F.col("year")), _next_year(F.col("year") - 1))
    return years.groupBy(*keys, "year").agg(F.sum(F.when(F.col("year") == F.col("since"), F.col("rest")).otherwise(whole)).alias("days"))


def condition_incidence(conditions: DataFrame, patients: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """New cases of each condition in each year, against the days on which people could have got it.

    People are at risk from birth until they first get the condition, die, or the
    clock is reached. Those without birth date, or dead since an unknown day, are
    left out. Time at risk is everybody's time less the time that people
    spent with the condition, so people and codes are never multiplied.
    """
    clock = F.to_date(calc.as_of_literal(as_of))
    people = latest_rows(patients.select("patient_id", "birth_date", "deceased_date", "deceased", "loaded_at", "run_id"), "patient_id").where(
        F.col("birth_date").isNotNull() & (F.col("deceased_date").isNotNull() | ~F.coalesce("deceased", F.lit(False))))
    watched = people.select("patient_id", F.col("birth_date").alias("start"), F.least("deceased_date", clock).alias("end"), "deceased_date")
    first = conditions.where("code is not null and onset_date is not null").groupBy(
        fhir.strip_urn(F.col("patient_id")).alias("patient_id"), "code").agg(F.min("onset_date").alias("onset"))
    courses = first.join(watched, "patient_id")
    new = (F.col("onset") >= F.col("start")) & (F.col("onset") <= F.coalesce("deceased_date", "onset")) & (F.col("onset") < clock)
    cases = courses.where(new).groupBy("code", F.year("onset").alias("year")).agg(F.count(F.lit(1)).alias("new_cases"))
    everyone = _days_by_year(watched, [], F.year(clock))
    affected = _days_by_year(courses.withColumn("start", F.greatest("start", "onset")), ["code"], F.year(clock)).withColumnRenamed("days", "spent")
    days = F.coalesce("days", F.lit(0)) - F.coalesce("spent", F.lit(0))
    rows = cases.join(everyone, "year", "left").join(affected, ["code", "year"], "left").select("code", "year", "new_cases", days.alias("days_at_risk"))
    return rows.withColumn("rate", F.try_divide(F.col("new_cases").cast("double") * 365250, F.col("days_at_risk")))


def commonest_active_code(conditions: DataFrame) -> str | None:
    """The code that most patients have as an active condition; of several, the first as text."""
    active = conditions.where((F.col("clinical_status") == "active") & F.col("code").isNotNull())
    top = active.groupBy("code").agg(F.count_distinct("patient_id").alias("n")).orderBy(F.desc("n"), "code").first()
    return top and top.code


def matched_controls(patients: DataFrame, conditions: DataFrame, code: str | None = None, controls_per_case: int = 2) -> DataFrame:
    """Living people with an active condition, each with people of the same gender and birth year who never had it.

    ``code`` is by default the commonest active one. Nobody is a control twice.
    Where people run short, the cases of a gender and birth year share them evenly.
    Cases and controls are numbered within gender and birth year, and
    control ``i`` goes to case ``i`` modulo the number of cases: a join on equal
    numbers, however many people share a birth year.
    """
    code = commonest_active_code(conditions) if code is None else code
    had = conditions.where(F.col("code") == F.lit(code)).groupBy(fhir.strip_urn(F.col("patient_id")).alias("patient_id")).agg(
        F.coalesce(F.bool_or(F.col("clinical_status") == "active"), F.lit(False)).alias("is_case"))
    people = latest_rows(patients.select("patient_id", "birth_date", "gender", "deceased", "loaded_at", "run_id"), "patient_id").where(
        "gender is not null and birth_date is not null and deceased is not true")
    group = ["gender", "birth_year"]
    able = people.join(had, "patient_id", "left").where("is_case is not false").select(
        F.struct("gender", F.year("birth_date").alias("birth_year"), F.col("is_case").isNotNull().alias("is_case"), "patient_id").alias("person"))
    numbered = with_row_number(able, "person").select("person.*", "row_no")
    sizes = numbered.groupBy(*group).agg(F.count_if("is_case").alias("cases"), F.min(F.when(F.col("is_case"), F.col("row_no"))).alias("first_case"),
                                         F.min("row_no").alias("first_row")).where("cases > 0")
    placed = numbered.join(sizes, group)
    cases = placed.where("is_case").select(*group, (F.col("row_no") - F.col("first_case")).alias("place"), "patient_id")
    place = F.col("row_no") - F.col("first_row")  # people without the condition come first in their group
    controls = placed.where(~F.col("is_case") & (place < F.col("cases") * controls_per_case)).groupBy(
        *group, (place % F.col("cases")).alias("place")).agg(F.collect_list("patient_id").alias("controls"))
    return cases.join(controls, [*group, "place"], "left").select(
        "patient_id", *group, F.coalesce("controls", F.array().cast("array<string>")).alias("controls"))
