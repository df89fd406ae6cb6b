"""How conditions and readings run: how long conditions last, which ones come together, and which values rise or fall."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions import calc, fhir

MICROSECONDS_A_YEAR = 365.25 * 86_400 * 1e6
#: A share this close to one half counts as one half.
HALF = 0.5 + 1e-9


def condition_resolution_time(conditions: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Per code, the Kaplan-Meier estimate of how long a condition stays open.

    A condition that has not ended counts as open for as long as it has been
    watched, so short courses do not look typical just because long ones are still
    running. Of each condition the latest row counts. Rows without code or onset, with
    an onset after the clock, or that end before they begin are left out.
    Conditions are first counted by code and days, so a frequent code is at
    most one row per day of its longest course.
    """
    clock = F.to_date(calc.as_of_literal(as_of))
    order = F.struct("loaded_at", "run_id", "abatement_date", "onset_date", "code")
    current = conditions.groupBy("condition_id").agg(F.max(order).alias("row")).select("row.code", "row.onset_date", "row.abatement_date")
    sound = current.where(F.col("code").isNotNull() & (F.col("onset_date") <= clock)
                          & (F.col("abatement_date").isNull() | (F.col("abatement_date") >= F.col("onset_date"))))
    over = F.coalesce(F.col("abatement_date") <= clock, F.lit(False))
    days = F.date_diff(F.when(over, F.col("abatement_date")).otherwise(clock), "onset_date")
    by_day = sound.groupBy("code", days.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count_if(over).alias("ended"))
    code = Window.partitionBy("code")
    watched = F.sum("n").over(code.orderBy(F.col("days").desc()))
    steps = by_day.withColumn("stays", 1 - F.col("ended") / watched)
    steps = steps.withColumn("open", F.product("stays").over(code.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)))
    return steps.groupBy("code").agg(
        F.sum("n").alias("conditions"), F.sum("ended").alias("resolved"),
        F.min(F.when((F.col("ended") > 0) & (F.col("open") <= HALF), F.col("days"))).alias("median_days"),
        F.coalesce(F.min(F.when(F.col("days") <= 365, F.col("open"))), F.lit(1.0)).alias("open_after_year"))


def comorbidity_pairs(conditions: DataFrame) -> DataFrame:
    """Pairs of active condition codes that patients have together, and how much more often than by chance.

    Patients with the same set of codes are counted as one row with a weight
    before sets are taken apart into pairs, so frequent combinations cost as
    little as rare ones. No pair is left out.
    """
    rows = conditions.where((F.col("clinical_status") == "active") & F.col("code").isNotNull()).select("patient_id", "code").distinct()
    sets = rows.groupBy("patient_id").agg(F.array_sort(F.collect_list("code")).alias("codes")).groupBy("codes").agg(F.count(F.lit(1)).alias("n"))
    first = sets.select("n", "codes", F.posexplode("codes").alias("at", "code_a"))
    both = first.select("n", "code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b"))
    pairs = both.groupBy("code_a", "code_b").agg(F.sum("n").alias("patients_both"))
    alone = first.groupBy("code_a").agg(F.sum("n").alias("patients_a"))
    everyone = sets.agg(F.sum("n").alias("everyone"))
    lift = F.col("patients_both").cast("double") * F.col("everyone") / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return (pairs.join(alone, "code_a").join(alone.toDF("code_b", "patients_b"), "code_b").crossJoin(F.broadcast(everyone))
            .select("code_a", "code_b", "patients_both", "patients_a", "patients_b", lift.alias("lift")))


def reading_trends(observations: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Per patient, code and unit, by how much a value changes a year: the slope of its least-squares line.

    Of each observation the latest row counts. Rows without code, time or finite
    number, and those after the clock, are left out, and so are groups with
    readings at one time only. Sums are combined before the shuffle, so a
    patient with very many readings costs no more than others.
    """
    clock, value = calc.as_of_literal(as_of), F.col("value_quantity")
    order = F.struct("loaded_at", "run_id", "effective_date", "value_quantity", "code", "value_unit", "patient_id")
    current = observations.groupBy("observation_id").agg(F.max(order).alias("row")).select("row.*")
    rows = current.where(F.col("code").isNotNull() & (F.col("effective_date") <= clock) & ~F.isnan(value) & (F.abs(value) != float("inf")))
    at = (F.unix_micros("effective_date") - F.unix_micros(clock)).cast("double")
    return rows.groupBy(fhir.strip_urn(F.col("patient_id")).alias("patient_id"), "code", "value_unit").agg(
        F.count(F.lit(1)).alias("readings"), F.min("effective_date").alias("first_at"), F.max("effective_date").alias("last_at"),
        (F.regr_slope(value, at) * MICROSECONDS_A_YEAR).alias("change_per_year")).where("first_at < last_at")
