"""AQI band classification of PM2.5 readings from location, month and year.

A probability forest and gradient-boosted trees are trained on a seeded 80/20 split of the
clean PM2.5 readings (keyed by RowID), scored on the held-out rows and compared by accuracy,
confusion counts and feature importance. Fitted models are saved under the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions.aqi import AQI_BANDS
from aerolith.operators.boosting import boosted_class, split_nodes, train_boosted
from aerolith.operators.classify import (accuracy, confusion_matrix, predict_class, split_importance, train_forest,
                                         weighted_cells)
from aerolith.operators.prepare import level_codes
from aerolith.operators.sampling import take_first_by_hash
from aerolith.plans.readings import clean_with_row_ids, input_version
from aerolith.session import materialize

SEED = 42
FOREST_FEATURES = ["location_enc", "month_enc", "Year"]
FEATURE_LABELS = {"location_enc": "location_name", "month_enc": "Month", "Year": "Year"}


def labelled_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Clean PM25 rows with a band other than Other, integer-coded, with a seeded train/test flag.

    location_enc and month_enc are 1-based codes of the sorted distinct values; label is the
    0-based code of the band in binary order. Training takes floor(0.8 n) rows by seeded
    hash order of RowID.
    """
    clean = clean_with_row_ids(spark, tables)
    rows = clean.where((F.col("Pollutant") == "PM25") & (F.col("AQI_Category") != "Other")).select(
        "RowID", "location_name", "Month", "Year", "AQI_Category")
    rows = materialize(rows, spark, "aqi_rows")  # read several times below; numbering all readings is the costly part
    codes = level_codes(rows, ["location_name", "Month"], base=1)
    loc = codes.where(F.col("column") == "location_name").select(
        F.col("value").alias("location_name"), F.col("code").alias("location_enc"))
    mon = codes.where(F.col("column") == "Month").select(F.col("value").alias("Month"),
                                                          F.col("code").alias("month_enc"))
    bands = F.array(*[F.lit(b) for b in AQI_BANDS])
    coded = (rows.join(loc, "location_name").join(F.broadcast(mon), "Month")
             .withColumn("label", (F.array_position(bands, F.col("AQI_Category")) - 1).cast("int")))
    n = rows.dropna(subset=["location_name", "Month"]).count()  # every place and month has a code
    return take_first_by_hash(coded, (n * 4) // 5, SEED, key=["RowID"], flag="train")


def _band(code) -> F.Column:
    return F.element_at(F.array(*[F.lit(b) for b in AQI_BANDS]), code + 1)


# Fitted models and the split they share, by the version of the raw readings and their kind: several jobs
# read the same ones, and each was saved when it was made. New readings lead to a new model.
_FITTED: dict[tuple, tuple] = {}


def _memo(spark: SparkSession, tables: str, kind: str, fit):
    key = (*input_version(spark, tables), kind)
    if key not in _FITTED:
        _FITTED[key] = fit()
    return _FITTED[key]


def split_rows(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """The training and the held-out rows, written once for both models."""
    rows = _memo(spark, tables, "split", lambda: materialize(labelled_rows(spark, tables), spark, "aqi_split"))
    return rows.where("train"), rows.where("NOT train")


def fitted_forest(spark: SparkSession, tables: str):
    return _memo(spark, tables, "forest", lambda: _fit_forest(spark, tables))


def fitted_boosted(spark: SparkSession, tables: str):
    return _memo(spark, tables, "boosted", lambda: _fit_boosted(spark, tables))


def _fit_forest(spark: SparkSession, tables: str):
    train, test = split_rows(spark, tables)
    return train_forest(weighted_cells(train, FOREST_FEATURES, "label"), FOREST_FEATURES, "label", seed=SEED), test


def _fit_boosted(spark: SparkSession, tables: str):
    train, test = split_rows(spark, tables)
    cells = weighted_cells(train, FOREST_FEATURES, "label")
    return train_boosted(cells, FOREST_FEATURES, "label", len(AQI_BANDS)), test


def forest_predictions(spark: SparkSession, tables: str) -> DataFrame:
    model, test = fitted_forest(spark, tables)
    scored = predict_class(model, test)
    return scored.select("RowID", F.col("AQI_Category").alias("actual"), _band(F.col("predicted")).alias("predicted"))


def boosted_predictions(spark: SparkSession, tables: str) -> DataFrame:
    model, test = fitted_boosted(spark, tables)
    return test.select("RowID", F.col("label").alias("actual"), boosted_class(model).alias("predicted"))


def aqi_forest_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out rows with actual and forest-predicted AQI band."""
    return forest_predictions(spark, tables)


def aqi_boosted_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out rows with actual and boosted-tree-predicted band codes."""
    return boosted_predictions(spark, tables)


def classifier_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out accuracy of the forest and the boosted trees side by side."""
    f = forest_predictions(spark, tables).select(F.lit("random_forest").alias("model"),
                                                 (F.col("actual") == F.col("predicted")).alias("hit"))
    b = boosted_predictions(spark, tables).select(F.lit("boosted_trees").alias("model"),
                                                  (F.col("actual") == F.col("predicted")).alias("hit"))
    both = f.unionByName(b).withColumn("_yes", F.lit(True))
    return accuracy(both, "hit", "_yes", by=["model"])


def aqi_confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Forest confusion counts for every (predicted, actual) pair of bands, zeros included."""
    return confusion_matrix(forest_predictions(spark, tables), "actual", "predicted", AQI_BANDS)


def forest_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Impurity decrease per feature over all trees of the forest, scaled to sum to 1."""
    model, _ = fitted_forest(spark, tables)
    nodes = spark.read.parquet(model.path)
    imp = split_importance(nodes, FOREST_FEATURES, regression_trees=False)
    names = spark.range(1).select(F.explode(F.array(*[F.lit(f) for f in FOREST_FEATURES])).alias("feature"))
    out = names.join(imp, "feature", "left").select(
        F.element_at(F.create_map(*[x for k, v in FEATURE_LABELS.items() for x in (F.lit(k), F.lit(v))]),
                     F.col("feature")).alias("feature"),
        F.coalesce("gain_total", F.lit(0.0)).alias("g"))
    # Three rows, one per feature: the share and rank windows are bounded.
    ranked = out.withColumn("importance", F.col("g") / F.sum("g").over(Window.partitionBy()))
    return ranked.select("feature", "importance", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), F.col("feature"))).cast("int").alias("rank"))


def boosted_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Gain, cover and split-frequency shares per feature over all boosted trees."""
    model, _ = fitted_boosted(spark, tables)
    sums = split_nodes(spark, model).groupBy("feature").agg(F.sum("gain").alias("gain"), F.sum("cover").alias("cover"),
                                                            F.count("*").alias("splits"))
    w = Window.partitionBy()  # one row per feature
    shares = sums.select("feature", (F.col("gain") / F.sum("gain").over(w)).alias("Gain"),
                         (F.col("cover") / F.sum("cover").over(w)).alias("Cover"),
                         (F.col("splits") / F.sum("splits").over(w)).alias("Frequency"))
    return shares.withColumn("rank", F.row_number().over(Window.orderBy(F.col("Gain").desc(), "feature")).cast("int"))
