"""Repair of invalid survey answers: misspelt ones are corrected, impossible ones set aside."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.text import trim_unicode
from aerolith.plans.survey import survey
from aerolith.session import scratch_path

YES_NO = ["Yes", "No"]
#: The answers that each text column may hold.
ALLOWED_ANSWERS = {
    "gender": ["Male", "Female"],
    "sleep_duration": ["Less than 5 hours", "5-6 hours", "7-8 hours", "More than 8 hours"],
    "dietary_habits": ["Healthy", "Moderate", "Unhealthy"],
    "have_you_ever_had_suicidal_thoughts": YES_NO,
    "family_history_of_mental_illness": YES_NO,
    "depression": YES_NO,
}
SHORT_FORMS = {"gender": {"M": "Male", "F": "Female"}}
#: The least and greatest possible number of each column.
NUMBER_RANGES = {"age": (18, 34), "academic_pressure": (1, 5), "study_satisfaction": (1, 5), "study_hours": (0, 12),
                 "financial_stress": (1, 5)}


def _plain(text: Column) -> Column:
    """Trimmed and in lower case, each run of one letter as a single letter."""
    return F.regexp_replace(F.lower(trim_unicode(text)), r"(\p{L})\1+", "$1")


def _plain_text(text: str) -> str:
    return re.sub(r"([^\W\d_])\1+", r"\1", text.strip().lower())


def repaired_answer(column: str) -> Column:
    """The allowed answer that a text answer stands for, null if it stands for none."""
    known = {a: a for a in ALLOWED_ANSWERS[column]} | SHORT_FORMS.get(column, {})
    forms = F.create_map(*[F.lit(x) for answer, meant in known.items() for x in (_plain_text(answer), meant)])
    return F.try_element_at(forms, _plain(F.col(column)))


def possible_number(column: str) -> Column:
    """The number if it lies in the column's range, else null."""
    return F.when(F.col(column).between(*NUMBER_RANGES[column]), F.col(column))


def repair_answers(answers: DataFrame) -> DataFrame:
    """Each row repaired, with ``n_repaired``, ``n_rejected`` and the ``rejected`` cells as they were.

    A text counts as an allowed answer if both are equal once outer white space, case and doubled
    letters are set aside. Missing answers stay missing. Repairing the result again changes nothing.
    """
    text = {c: repaired_answer(c) for c in ALLOWED_ANSWERS}
    numbers = {c: possible_number(c) for c in NUMBER_RANGES}
    given = {c: F.col(c).isNotNull() for c in text} | {c: F.col(c).isNotNull() & ~F.isnan(c) for c in numbers}
    repaired = F.array(*[new != F.col(c) for c, new in text.items()])
    lost = [F.when(given[c] & new.isNull(), F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")))
            for c, new in {**text, **numbers}.items()]
    new = text | numbers
    return answers.select(*[new[c].alias(c) for c in answers.columns],
                          F.size(F.filter(repaired, lambda changed: changed)).alias("n_repaired"),
                          F.array_compact(F.array(*lost)).alias("rejected")).withColumn("n_rejected", F.size("rejected"))


def repair_survey(spark: SparkSession, tables: str) -> DataFrame:
    """The survey with misspelt answers corrected and impossible ones emptied.

    The repaired survey is written, and the rejected cells with their original values beside it,
    each with the repaired row that it came from.
    """
    answers = survey(spark, tables)
    folder = scratch_path(spark, "repaired_survey")
    repair_answers(answers).write.mode("error").parquet(f"{folder}/repaired")
    repaired = spark.read.parquet(f"{folder}/repaired")
    cells = repaired.where("n_rejected > 0").select(F.explode("rejected").alias("cell"), F.struct(*answers.columns).alias("row"))
    cells.select("cell.*", "row").write.mode("error").parquet(f"{folder}/rejected_cells")
    return repaired.select(*answers.columns, "n_repaired", "n_rejected")
