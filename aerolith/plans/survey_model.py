"""Models of depression from the other survey answers: a classifier, and how each answer changes the odds."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators.aggregates import numeric_columns, string_columns
from aerolith.operators.logistic import fit_logistic
from aerolith.plans.survey import balanced_split, prepared_survey, survey
from aerolith.plans.survey_quality import ALLOWED_ANSWERS, NUMBER_RANGES, repair_answers
from aerolith.session import materialize, scratch_path

LABEL, ANSWER = "Depression_Flag", "Depression"


def answer_pipeline(train: DataFrame, label: str, left_out: tuple[str, ...]) -> Pipeline:
    """Feature preparation and model in one: text answers as one term each, numbers as they are.

    An answer that no training row has gets a term of its own without weight, and a missing number
    counts as 0, so every row can be scored.
    """
    numbers = [c for c in numeric_columns(train) if c not in (label, *left_out)]
    answers = [c for c in string_columns(train) if c not in left_out]
    filled = ", ".join(f"coalesce(nanvl(`{c}`, NULL), 0D) AS `{c}_value`" for c in numbers)
    coded, terms = [f"{c}_code" for c in answers], [f"{c}_terms" for c in answers]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        StringIndexer(inputCols=answers, outputCols=coded, handleInvalid="keep"),
        OneHotEncoder(inputCols=coded, outputCols=terms, handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_value" for c in numbers] + terms, outputCol="features"),
        LogisticRegression(labelCol=label, regParam=0.001, family="binomial")])


def depression_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out students with their actual flag and its predicted probability.

    The model is fitted on the training rows of the balanced survey only and saved together with its
    feature preparation; the saved model scores the held-out rows.
    """
    rows = materialize(balanced_split(prepared_survey(spark, tables), LABEL), spark, "survey_split")
    train, test = (rows.where(F.col("set") == part).drop("set") for part in ("train", "test"))
    if train.isEmpty():
        return rows.select("row_id", F.col(LABEL).alias("actual"), F.lit(None).cast("double").alias("probability"),
                           F.lit(None).cast("int").alias("predicted")).where(F.lit(False))
    path = scratch_path(spark, "depression_model")
    answer_pipeline(train, LABEL, ("row_id", ANSWER)).fit(train).write().save(path)
    return score_students(PipelineModel.load(path), test)


def score_students(model: PipelineModel, students: DataFrame) -> DataFrame:
    """``row_id``, ``actual``, ``probability`` of depression and ``predicted`` flag of each student.

    Probabilities are rounded to 9 digits, since sums over tasks can differ in the last ones.
    """
    scored = model.transform(students).withColumn("probability", F.round(vector_to_array("probability")[1], 9))
    return scored.select("row_id", F.col(LABEL).alias("actual"), "probability",
                         (F.col("probability") > 0.5).cast("int").alias("predicted"))


#: The answers that the others are compared with.
BASELINES = ("Male", "Less than 5 hours", "Healthy", "No")
Z95 = 1.959964


def answer_terms(target: str = "depression") -> dict[str, Column]:
    """The terms of the odds model: numbers as they are, and 0 or 1 for each answer other than its baseline."""
    answers = {f"{c}={a}": (F.col(c) == a).cast("double") for c, allowed in ALLOWED_ANSWERS.items() if c != target
               for a in allowed if a not in BASELINES}
    return {c: F.col(c).cast("double") for c in NUMBER_RANGES} | answers


def answer_odds(answers: DataFrame, target: str = "depression") -> DataFrame:
    """Per term, how it changes the odds of ``target`` = 'Yes' while all others stay the same.

    The answers are repaired first; rows with a missing answer are left out and repeated rows count
    once. Terms that never vary have null values, and all have if the likelihood has no unique finite maximum.
    """
    spark, terms = answers.sparkSession, answer_terms(target)
    names = {t: f"t{i}" for i, t in enumerate(terms)}
    rows = repair_answers(answers).select(*answers.columns).dropna().distinct()
    rows = rows.select(*[v.alias(names[t]) for t, v in terms.items()], (F.col(target) == "Yes").cast("double").alias("label"))
    fitted = fit_logistic(materialize(rows, spark, "survey_terms"), list(names.values()), "label") or {}
    found = []
    for term, name in {"intercept": "intercept", **names}.items():
        estimate, error = fitted.get(name, (None, None))
        ends = [None] * 3 if error is None else [math.exp(estimate + z * error) for z in (0.0, -Z95, Z95)]
        found.append((term, estimate, error, *ends))
    return spark.createDataFrame(found, "term string, estimate double, std_error double, odds_ratio double, lo95 double, hi95 double")


def depression_odds(spark: SparkSession, tables: str) -> DataFrame:
    """How each survey answer changes the odds of depression, by logistic regression on the repaired survey."""
    return answer_odds(survey(spark, tables))
