"""Clinical reports over the patients, conditions and observations tables.

Each report is a function of DataFrames; literals of the shipped reports are
keyword arguments with the same defaults. Plans aggregate before they join,
and every group-wise step either aggregates with a map-side combine or keeps a
bounded number of rows per group, so a key holding a large share of the rows
costs only its own rows once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions import calc, fhir

# LOINC codes read by the risk cohort's vital signs.
BODY_TEMPERATURE = "8310-5"
HEART_RATE = "8867-4"
SYSTOLIC_BP = "8480-6"

# Accuracy of the approximate median sketch: rank error at most n / accuracy.
MEDIAN_ACCURACY = 10000


def _count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


# ---- demographics -----------------------------------------------------------

def patient_demographics(patients: DataFrame,
                         as_of: dt.datetime | str | None = None) -> DataFrame:
    """Population summary by gender, race, ethnicity and state.

    Every row counts (all runs, repeats included); NULL is its own group.
    ``percentage`` is the group's share of all rows, ``deceased_count`` counts
    rows with ``deceased`` true and ``avg_age`` is the mean calendar-year age.
    """
    keys = ["gender", "race", "ethnicity", "state"]
    age = calc.age_years(F.col("birth_date"), calc.as_of_literal(as_of))
    groups = patients.groupBy(*keys).agg(
        _count().alias("patient_count"),
        F.count_if(F.col("deceased").eqNullSafe(True)).cast("bigint").alias("deceased_count"),
        F.avg(age).alias("_avg_age"),
    )
    total = groups.agg(F.sum("patient_count").alias("_total"))
    return (groups.crossJoin(total)
            .select(*keys, "patient_count",
                    calc.round_half_away(F.col("patient_count") * F.lit(100.0) / F.col("_total"), 2)
                    .alias("percentage"),
                    "deceased_count",
                    calc.round_half_away(F.col("_avg_age"), 1).alias("avg_age"))
            .orderBy(F.col("patient_count").desc(), *[F.col(k).asc_nulls_first() for k in keys]))


# ---- conditions -------------------------------------------------------------

def active_patient_conditions(conditions: DataFrame, patients: DataFrame,
                              as_of: dt.datetime | str | None = None,
                              strip_urn: bool = False) -> DataFrame:
    """Distinct (patient, active code, display, gender, race, age) tuples.

    Both sides are made distinct before the join; the joined tuples are then
    distinct already, so no distinct runs over the (larger) join output.
    """
    patient_id = F.col("patient_id")
    if strip_urn:
        patient_id = fhir.strip_urn(patient_id)
    active = (conditions.filter(F.col("clinical_status") == "active")
              .select(patient_id.alias("patient_id"), "code", "code_display")
              .distinct())
    people = (patients.select(
        "patient_id", "gender", "race",
        calc.age_years(F.col("birth_date"), calc.as_of_literal(as_of)).alias("age"))
        .distinct())
    return active.join(people, "patient_id", "inner").select(
        "patient_id", "code", "code_display", "gender", "race", "age")


def condition_prevalence(conditions: DataFrame, patients: DataFrame,
                         as_of: dt.datetime | str | None = None, min_patients: int = 10,
                         top: int | None = 25, strip_urn: bool = False) -> DataFrame:
    """Active conditions by number of patients, with prevalence over all patient rows.

    Tuples are first reduced per (code, display, patient), so the group-level
    aggregate receives one partial row per map task for any hot code.
    """
    tuples = active_patient_conditions(conditions, patients, as_of, strip_urn)
    per_patient = tuples.groupBy("code", "code_display", "patient_id").agg(
        _count().alias("n"),
        F.sum("age").alias("age_sum"),
        F.count("age").alias("age_n"),
        F.count_if(F.col("gender") == "male").alias("male"),
        F.count_if(F.col("gender") == "female").alias("female"),
    )
    groups = per_patient.groupBy("code", "code_display").agg(
        _count().alias("patient_count"),
        F.try_divide(F.sum("age_sum"), F.sum("age_n")).alias("_avg_age"),
        F.sum("male").cast("bigint").alias("male_count"),
        F.sum("female").cast("bigint").alias("female_count"),
    ).filter(F.col("patient_count") >= min_patients)
    total = patients.agg(_count().alias("_total"))
    out = groups.crossJoin(total).select(
        "code", F.col("code_display").alias("condition_name"), "patient_count",
        calc.round_half_away(F.col("patient_count") * F.lit(100.0) / F.col("_total"), 2)
        .alias("prevalence_pct"),
        calc.round_half_away(F.col("_avg_age"), 1).alias("avg_patient_age"),
        "male_count", "female_count",
    ).orderBy(F.col("patient_count").desc(), F.col("code").asc_nulls_first(),
              F.col("condition_name").asc_nulls_first())
    return out.limit(top) if top else out


def condition_burden(conditions: DataFrame, max_names: int = 10) -> DataFrame:
    """Per patient id: distinct active codes and up to ``max_names`` distinct names.

    Names are kept with a row-number limit, which Spark applies per map task
    before the shuffle, so no patient's full name list is ever gathered.
    """
    active = conditions.filter(F.col("clinical_status") == "active")
    counts = active.groupBy("patient_id").agg(
        F.count_distinct("code").cast("bigint").alias("condition_count"))
    names = (active.filter(F.col("code_display").isNotNull())
             .select("patient_id", "code_display").distinct())
    rank = F.row_number().over(Window.partitionBy("patient_id").orderBy("code_display"))
    first = (names.withColumn("_rank", rank).filter(F.col("_rank") <= max_names)
             .groupBy("patient_id")
             .agg(F.array_sort(F.collect_list("code_display")).alias("conditions")))
    return (counts.join(first, "patient_id", "left")
            .select("patient_id", "condition_count",
                    F.coalesce(F.col("conditions"), F.array().cast("array<string>"))
                    .alias("conditions")))


# ---- vital signs --------------------------------------------------------------

def _vitals(observations: DataFrame) -> DataFrame:
    return observations.filter((F.col("category") == "vital-signs")
                               & F.col("value_quantity").isNotNull())


def _vital_groups(vitals: DataFrame, median: Column | None) -> DataFrame:
    """Per (code, display, unit): counts, mean, deviation, extremes and optional median.

    The distinct patient count is computed on its own (per group and patient,
    then per group) and joined back on the group keys: mixed with the
    percentile sketch in one aggregate, Spark's distinct rewrite would carry
    a sketch buffer through every expanded row.
    """
    keys = ["code", "code_display", "value_unit"]
    aggs = [
        _count().alias("observation_count"),
        F.avg("value_quantity").alias("avg_value"),
        F.stddev_samp("value_quantity").alias("std_dev"),
        F.min("value_quantity").alias("min_value"),
        F.max("value_quantity").alias("max_value"),
    ]
    if median is not None:
        aggs.append(median.alias("median_value"))
    stats = vitals.groupBy(*keys).agg(*aggs)
    patients = (vitals.groupBy(*keys, "patient_id").agg(F.lit(1).alias("_one"))
                .groupBy(*keys).agg(F.count("patient_id").cast("bigint").alias("patient_count"))
                .select(*[F.col(k).alias(k + "_p") for k in keys], "patient_count"))
    joined = stats.join(patients, _same_keys(keys, "_p"), "inner")
    return joined.select(*keys, "observation_count", "patient_count",
                         *[c for c in stats.columns if c not in keys and c != "observation_count"])


def _vital_output(groups: DataFrame) -> DataFrame:
    def r2(name: str) -> Column:
        return calc.round_half_away(F.col(name), 2).alias(name)

    return groups.select(
        "code", F.col("code_display").alias("vital_sign"), F.col("value_unit").alias("unit"),
        "observation_count", "patient_count",
        r2("avg_value"), r2("std_dev"), r2("min_value"), r2("median_value"), r2("max_value"),
    ).orderBy(F.col("observation_count").desc(), F.col("code").asc_nulls_first(),
              F.col("vital_sign").asc_nulls_first(), F.col("unit").asc_nulls_first())


def vital_signs_summary(observations: DataFrame) -> DataFrame:
    """Count, patients, mean, sample deviation, min, approximate median and max per vital sign."""
    median = F.percentile_approx("value_quantity", 0.5, MEDIAN_ACCURACY)
    return _vital_output(_vital_groups(_vitals(observations), median))


def _same_keys(names: list[str], suffix: str) -> Column:
    """Null-safe equality of ``names`` with their ``suffix``-renamed copies."""
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).eqNullSafe(F.col(name + suffix))
    return cond


def exact_lower_median(values: DataFrame, keys: list[str], value: str,
                       accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact lower median (rank ceil(n/2)) of ``value`` per group of ``keys``.

    A percentile sketch first brackets the median between two values. The
    sketch misses a rank by at most ``1/accuracy`` of the group and the bracket
    is three times as wide on each side, so the median lies inside. Rows are
    then counted per distinct value of the bracket, with everything below it
    counted at its lower end, and a running sum over those few values finds
    the median. Equal values combine before the shuffle.
    """
    g = [f"_g{i}" for i in range(len(keys))]
    rows = values.select(*[F.col(k).alias(n) for k, n in zip(keys, g)], F.col(value).alias("_v"))
    margin = 3.0 / accuracy
    quantiles = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    bounds = rows.groupBy(*g).agg(
        F.count("_v").alias("_n"), F.percentile_approx("_v", quantiles, accuracy).alias("_q"))
    bounds = bounds.select(*[F.col(n).alias(n + "_b") for n in g], "_n",
                           F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    counts = (rows.join(bounds, _same_keys(g, "_b"), "inner").filter(F.col("_v") <= F.col("_hi"))
              .groupBy(*g, "_n", F.greatest("_v", "_lo").alias("_v")).agg(_count().alias("_rows")))
    reached = F.sum("_rows").over(Window.partitionBy(*g).orderBy("_v"))
    return (counts.withColumn("_reached", reached).filter(F.col("_reached") * 2 >= F.col("_n"))
            .groupBy(*g).agg(F.min("_v").alias("_v"))
            .select(*[F.col(n).alias(key) for n, key in zip(g, keys)], F.col("_v").alias(value)))


def vital_signs_exact_median(observations: DataFrame) -> DataFrame:
    """As :func:`vital_signs_summary`, with the exact lower median."""
    vitals = _vitals(observations)
    keys = ["code", "code_display", "value_unit"]
    groups = _vital_groups(vitals, None)
    medians = exact_lower_median(vitals.select(*keys, "value_quantity"), keys, "value_quantity")
    medians = medians.select(*[F.col(k).alias(k + "_m") for k in keys],
                             F.col("value_quantity").alias("median_value"))
    joined = groups.join(medians, _same_keys(keys, "_m"), "left").drop(*[k + "_m" for k in keys])
    return _vital_output(joined)


def recent_vitals(observations: DataFrame, as_of: dt.datetime | str | None = None,
                  lookback_days: int = 365) -> DataFrame:
    """Per patient id: maxima of temperature, heart rate and systolic pressure, and latest time.

    Rows count from ``as_of - lookback_days`` on, with no upper bound.
    """
    cutoff = calc.as_of_literal(as_of) - F.expr(f"INTERVAL {int(lookback_days)} DAYS")
    recent = observations.filter((F.col("category") == "vital-signs")
                                 & (F.col("effective_date") >= cutoff))

    def peak(code: str) -> Column:
        return F.max(F.when(F.col("code") == code, F.col("value_quantity")))

    return recent.groupBy("patient_id").agg(
        peak(BODY_TEMPERATURE).alias("last_temp_c"),
        peak(HEART_RATE).alias("last_heart_rate"),
        peak(SYSTOLIC_BP).alias("last_systolic_bp"),
        F.max("effective_date").alias("last_vital_date"),
    )


# ---- labs ---------------------------------------------------------------------

def _labs(observations: DataFrame) -> DataFrame:
    return observations.filter((F.col("category") == "laboratory")
                               & F.col("value_quantity").isNotNull())


def lab_baselines(observations: DataFrame, min_rows: int = 50) -> DataFrame:
    """Mean, sample deviation and count per lab code, display and unit (groups of ``min_rows``+)."""
    return (_labs(observations).groupBy("code", "code_display", "value_unit")
            .agg(F.avg("value_quantity").alias("mean_val"),
                 F.stddev_samp("value_quantity").alias("std_val"),
                 _count().alias("total_obs"))
            .filter(F.col("total_obs") >= min_rows))


def abnormal_labs(observations: DataFrame, min_rows: int = 50, threshold: float = 2.0,
                  top: int | None = 100, match_unit: bool = False) -> DataFrame:
    """Lab values furthest from their baselines by z-score beyond ``threshold``.

    A value is scored against every baseline of its code (any display or
    unit), or with ``match_unit`` only against baselines of its code and unit.
    The baseline table has one row per lab group, so the planner broadcasts it
    when its measured size allows and shuffles otherwise.
    """
    labs = _labs(observations)
    base = lab_baselines(observations, min_rows).select(
        F.col("code").alias("_b_code"), F.col("code_display").alias("_b_display"),
        F.col("value_unit").alias("_b_unit"), "mean_val", "std_val")
    cond = labs["code"] == base["_b_code"]
    if match_unit:
        cond = cond & (labs["value_unit"] == base["_b_unit"])
    z = F.try_divide(F.col("value_quantity") - F.col("mean_val"), F.col("std_val"))
    scored = (labs.join(base, cond, "inner")
              .filter(F.col("std_val").isNotNull() & (F.col("std_val") != 0))
              .withColumn("_z", z)
              .filter(F.abs(F.col("_z")) > threshold))
    ordered = scored.orderBy(F.abs(F.col("_z")).desc(), F.col("observation_id").asc_nulls_first(),
                             F.col("_b_display").asc_nulls_first(),
                             F.col("_b_unit").asc_nulls_first())
    if top:
        ordered = ordered.limit(top)
    return ordered.select(
        "patient_id", "code", F.col("code_display").alias("lab_test"),
        F.col("value_quantity").alias("value"), F.col("value_unit").alias("unit"),
        "effective_date",
        calc.round_half_away(F.col("mean_val"), 2).alias("population_mean"),
        calc.round_half_away(F.col("_z"), 2).alias("z_score"),
        F.when(F.col("_z") > threshold, F.lit("HIGH")).otherwise(F.lit("LOW")).alias("flag"),
    )


# ---- risk cohort ----------------------------------------------------------------

def risk_cohort(patients: DataFrame, conditions: DataFrame, observations: DataFrame,
                as_of: dt.datetime | str | None = None, top: int | None = 100,
                high_conditions: int = 5, high_age: int = 65,
                medium_conditions: int = 3) -> DataFrame:
    """Living patients with condition burden, recent vital maxima and a risk tier.

    Each patients row whose ``deceased`` is not true gives one row. The tier
    is HIGH with ``high_conditions`` or more active codes at age
    ``high_age`` or more, MEDIUM with ``medium_conditions`` or more, else LOW.
    """
    burden = condition_burden(conditions)
    vitals = recent_vitals(observations, as_of).select(
        "patient_id", "last_systolic_bp", "last_heart_rate", "last_vital_date")
    living = patients.filter(~F.col("deceased").eqNullSafe(True)).select(
        "patient_id", "gender", "city", "state",
        calc.age_years(F.col("birth_date"), calc.as_of_literal(as_of)).alias("age"))
    n = F.col("condition_count")
    tier = (F.when((n >= high_conditions) & (F.col("age") >= high_age), F.lit("HIGH"))
            .when(n >= medium_conditions, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))
    joined = (living.join(burden, "patient_id", "left")
              .join(vitals, "patient_id", "left")
              .select("patient_id", "gender", "age", "city", "state", "condition_count",
                      "conditions", "last_systolic_bp", "last_heart_rate", "last_vital_date",
                      tier.alias("risk_tier")))
    if not top:
        return joined
    return (joined.orderBy(F.col("condition_count").desc_nulls_last(),
                           F.col("age").desc_nulls_last(), F.col("patient_id").asc())
            .limit(top))


def risk_tier_counts(patients: DataFrame, conditions: DataFrame, observations: DataFrame,
                     as_of: dt.datetime | str | None = None) -> DataFrame:
    """Rows per risk tier over the full cohort, and how many have an active condition."""
    full = risk_cohort(patients, conditions, observations, as_of, top=None)
    return full.groupBy("risk_tier").agg(
        _count().alias("patients"),
        F.count("condition_count").cast("bigint").alias("with_conditions"))
