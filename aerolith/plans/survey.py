"""Student mental-health survey: typing, preparation, balancing and descriptive summaries.

Answers arrive with typos, impossible ages and gaps. Preparation fills the gaps, flags
depression, trims study-hour outliers, collapses repeats and scales academic pressure;
typos and impossible values are kept, as the analysis does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.numeric import flag_equals
from aerolith.operators.aggregates import (column_stats, count_by, group_mean, nulls_per_row, numeric_columns,
                                           string_columns, value_counts)
from aerolith.operators.prepare import PrepareSpec, prepare_table
from aerolith.operators.quantiles import quantile_columns
from aerolith.operators.relational import filter_above_mean, rename_positional, repeat_rows
from aerolith.operators.sampling import balance_classes, train_test_split
from aerolith.operators.windows import with_row_id
from aerolith.session import read_table, scratch_path
from aerolith.sources.csv_io import read_csv, write_csv

SHORT_NAMES = ["Gender", "Age", "Ac_Pressure", "Study_Sat", "Sleep_Dur", "Diet_Habits", "Suicidal", "Study_Hrs",
               "Fin_Stress", "Fam_History", "Depression"]
SEED = 123


def survey(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "survey_responses")


def typed_survey(spark: SparkSession, tables: str) -> DataFrame:
    """Scores and ages as int (truncated toward zero), depression as boolean; bad values null."""
    df = survey(spark, tables)
    as_int = {c: F.col(c).try_cast("int") for c in
              ["age", "academic_pressure", "study_satisfaction", "study_hours", "financial_stress"]}
    typed = df.withColumns(as_int).withColumn(
        "depression", F.when(F.col("depression") == "Yes", True).when(F.col("depression") == "No", False))
    return typed.select(*df.columns)


def survey_prepare_spec(df: DataFrame) -> PrepareSpec:
    return PrepareSpec(median_cols=numeric_columns(df), mode_cols=string_columns(df),
                       flag_name="Depression_Flag", flag_source="Depression", flag_rule="equals", flag_value="Yes",
                       iqr_col="Study_Hrs", scale_col="Ac_Pressure", scale_out="Ac_Pressure_Norm")


def prepared_survey(spark: SparkSession, tables: str) -> DataFrame:
    renamed = rename_positional(survey(spark, tables), SHORT_NAMES)
    return prepare_table(renamed, survey_prepare_spec(renamed), spark, "prepared_survey")


def balanced_split(prepared: DataFrame, label: str, seed: int = SEED) -> DataFrame:
    """Balance on ``label``, number 1..2m as row_id and split floor(0.8 * 2m) / rest."""
    balanced = balance_classes(prepared, label, seed)
    numbered = with_row_id(balanced, "row_id")
    return train_test_split(numbered, 0.8, seed, key=["row_id"], rounding="floor")


def prepare_survey(spark: SparkSession, tables: str) -> DataFrame:
    """The prepared survey; the balanced train and test tables are written beside it."""
    prepared = prepared_survey(spark, tables)
    balanced_split(prepared, "Depression_Flag").write.mode("error").partitionBy("set").parquet(
        scratch_path(spark, "survey_split"))
    return prepared


def balance_depression(spark: SparkSession, tables: str) -> DataFrame:
    """The prepared survey balanced on the depression flag and split 80/20."""
    return balanced_split(prepared_survey(spark, tables), "Depression_Flag").select("row_id", "set",
                                                                                      "Depression_Flag")


def study_hours_by_sleep(spark: SparkSession, tables: str) -> DataFrame:
    """Mean study hours per sleep band (null is its own band)."""
    return group_mean(survey(spark, tables), ["sleep_duration"], "study_hours", "mean_study_hours").select(
        "sleep_duration", "mean_study_hours", "n", "n_used")


def survey_answer_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Answers per text column as written, nulls included, with distinct non-null answers per column."""
    df = survey(spark, tables)
    counts = value_counts(df, string_columns(df), "column", "answer")
    distinct = counts.where(F.col("answer").isNotNull()).groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    return counts.join(distinct, "column", "left").select(
        "column", "answer", "n", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"))


def survey_column_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Length, sum, mean, variance, sd, median, min and max of each numeric column."""
    df = survey(spark, tables)
    return column_stats(df, numeric_columns(df))


def survey_quantiles(spark: SparkSession, tables: str,
                     probs: tuple[float, ...] = (0.0, 0.25, 0.5, 0.75, 1.0)) -> DataFrame:
    """Chosen quantiles of each numeric column by linear interpolation, with the IQR."""
    df = survey(spark, tables)
    cols = numeric_columns(df)
    q = quantile_columns(df, cols, sorted(set(probs) | {0.25, 0.75}))
    iqr = q.groupBy("column").agg(
        (F.max(F.when(F.col("prob") == 0.75, F.col("quantile")))
         - F.max(F.when(F.col("prob") == 0.25, F.col("quantile")))).alias("iqr"))
    grid = spark.createDataFrame([(c, float(p)) for c in cols for p in probs], "column string, prob double")
    return grid.join(q, ["column", "prob"], "left").join(iqr, "column", "left").select(
        "column", "prob", F.col("quantile").alias("value"), "iqr")


def students_above_mean_age(spark: SparkSession, tables: str) -> DataFrame:
    """Students older than the mean age, with ages of 30 and over labelled '30+'."""
    above = filter_above_mean(survey(spark, tables), "age")
    label = F.when(F.col("age") >= 30, F.lit("30+")).otherwise(F.col("age").cast("bigint").cast("string"))
    return above.select("gender", "age", label.alias("age_label"), "depression")


def flag_yes_answers(spark: SparkSession, tables: str) -> DataFrame:
    """1/0 flags for exact 'Yes' answers; nulls stay null."""
    df = survey(spark, tables)
    return df.select(
        F.col("have_you_ever_had_suicidal_thoughts").alias("suicidal"),
        flag_equals("have_you_ever_had_suicidal_thoughts", "Yes").alias("suicidal_flag"),
        F.col("family_history_of_mental_illness").alias("family"),
        flag_equals("family_history_of_mental_illness", "Yes").alias("family_flag"),
        "depression", flag_equals("depression", "Yes").alias("depression_flag"))


def expand_sleep_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency table of sleep band by diet, expanded back to one row per counted unit."""
    freq = count_by(survey(spark, tables), ["sleep_duration", "dietary_habits"], "n")
    return repeat_rows(freq, "n", "copy").select("sleep_duration", "dietary_habits", "copy")


def missing_rows_by_column_set(spark: SparkSession, tables: str) -> DataFrame:
    """How many rows have exactly k null cells, for each k present."""
    return nulls_per_row(survey(spark, tables))


def csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the survey as CSV (header, NA for null) and read it back with the trimming and null rules."""
    df = survey(spark, tables)
    path = scratch_path(spark, "survey_csv")
    write_csv(df, path)
    return read_csv(spark, path, df.schema).select(*df.columns)


# ---- reference SQL (DuckDB dialect) ------------------------------------------------------------

STUDY_HOURS_BY_SLEEP_SQL = """
SELECT sleep_duration, avg(study_hours) AS mean_study_hours, CAST(count(*) AS BIGINT) AS n,
       CAST(count(study_hours) AS BIGINT) AS n_used
FROM survey_responses GROUP BY 1
"""

SURVEY_ANSWER_COUNTS_SQL = """
WITH long AS (
  SELECT 'gender' AS "column", gender AS answer FROM survey_responses
  UNION ALL SELECT 'sleep_duration', sleep_duration FROM survey_responses
  UNION ALL SELECT 'dietary_habits', dietary_habits FROM survey_responses
  UNION ALL SELECT 'have_you_ever_had_suicidal_thoughts', have_you_ever_had_suicidal_thoughts FROM survey_responses
  UNION ALL SELECT 'family_history_of_mental_illness', family_history_of_mental_illness FROM survey_responses
  UNION ALL SELECT 'depression', depression FROM survey_responses)
SELECT "column", answer, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT answer) OVER (PARTITION BY "column") AS BIGINT) AS n_distinct
FROM long GROUP BY 1, 2
"""

FLAG_YES_ANSWERS_SQL = """
SELECT have_you_ever_had_suicidal_thoughts AS suicidal,
       CAST(have_you_ever_had_suicidal_thoughts = 'Yes' AS INTEGER) AS suicidal_flag,
       family_history_of_mental_illness AS family, CAST(family_history_of_mental_illness = 'Yes' AS INTEGER) AS family_flag,
       depression, CAST(depression = 'Yes' AS INTEGER) AS depression_flag
FROM survey_responses
"""

EXPAND_SLEEP_COUNTS_SQL = """
SELECT sleep_duration, dietary_habits, CAST(c AS BIGINT) AS copy
FROM (SELECT sleep_duration, dietary_habits, count(*) AS n FROM survey_responses GROUP BY 1, 2),
     LATERAL (SELECT unnest(range(1, n + 1)) AS c)
"""

MISSING_ROWS_BY_COLUMN_SET_SQL = """
SELECT CAST(k AS INTEGER) AS k, CAST(count(*) AS BIGINT) AS "rows" FROM (
  SELECT (gender IS NULL)::INT + (age IS NULL OR isnan(age))::INT + (academic_pressure IS NULL OR isnan(academic_pressure))::INT
       + (study_satisfaction IS NULL OR isnan(study_satisfaction))::INT + (sleep_duration IS NULL)::INT
       + (dietary_habits IS NULL)::INT + (have_you_ever_had_suicidal_thoughts IS NULL)::INT
       + (study_hours IS NULL OR isnan(study_hours))::INT + (financial_stress IS NULL OR isnan(financial_stress))::INT
       + (family_history_of_mental_illness IS NULL)::INT + (depression IS NULL)::INT AS k
  FROM survey_responses) GROUP BY 1
"""

TYPED_SURVEY_SQL = """
SELECT gender, TRY_CAST(trunc(age) AS INTEGER) AS age, TRY_CAST(trunc(academic_pressure) AS INTEGER) AS academic_pressure,
       TRY_CAST(trunc(study_satisfaction) AS INTEGER) AS study_satisfaction, sleep_duration, dietary_habits,
       have_you_ever_had_suicidal_thoughts, TRY_CAST(trunc(study_hours) AS INTEGER) AS study_hours,
       TRY_CAST(trunc(financial_stress) AS INTEGER) AS financial_stress, family_history_of_mental_illness,
       CASE depression WHEN 'Yes' THEN true WHEN 'No' THEN false END AS depression
FROM survey_responses
"""

STUDENTS_ABOVE_MEAN_AGE_SQL = """
SELECT gender, age, CASE WHEN age >= 30 THEN '30+' ELSE CAST(CAST(trunc(age) AS BIGINT) AS VARCHAR) END AS age_label,
       depression
FROM survey_responses WHERE age > (SELECT avg(age) FROM survey_responses)
"""

SURVEY_COLUMN_STATS_SQL = """
WITH long AS (
  SELECT 'age' AS "column", age AS v FROM survey_responses
  UNION ALL SELECT 'academic_pressure', academic_pressure FROM survey_responses
  UNION ALL SELECT 'study_satisfaction', study_satisfaction FROM survey_responses
  UNION ALL SELECT 'study_hours', study_hours FROM survey_responses
  UNION ALL SELECT 'financial_stress', financial_stress FROM survey_responses)
SELECT "column", CAST(count(v) AS BIGINT) AS n, CAST(count(*) - count(v) AS BIGINT) AS n_null, sum(v) AS sum,
       avg(v) AS mean, var_samp(v) AS var, stddev_samp(v) AS sd, quantile_cont(v, 0.5) AS median, min(v) AS min,
       max(v) AS max
FROM long GROUP BY 1
"""
