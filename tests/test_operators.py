"""Operators on small hand-made rows: quantiles, ids, sampling, preparation, matrices, text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolith.functions.numeric import arithmetic
from aerolith.functions.text import normalize_label
from aerolith.operators.aggregates import missing_audit, mode_first_seen, null_counts
from aerolith.operators.matrix import elementwise, matmul, number_cells, reduce_margins, reshape, slice_cells, transpose
from aerolith.operators.prepare import iqr_filter, level_codes, min_max_scale
from aerolith.operators.quantiles import exact_quantiles
from aerolith.operators.sampling import balance_classes, sample_n, train_test_split
from aerolith.operators.windows import rank_average, with_ordered_index, with_row_id


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(7)
    vals = np.round(rng.normal(size=300), 2).tolist() + [None, float("nan")]
    groups = ["a" if i % 3 else "b" for i in range(len(vals))]
    df = spark.createDataFrame(list(zip(groups, vals)), "g string, v double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = {(r.g, r.prob): r.quantile for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    for g in ("a", "b"):
        xs = np.array([v for gg, v in zip(groups, vals) if gg == g and v is not None and not np.isnan(v)])
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.quantile(xs, p), abs=1e-12)


def test_quantile_of_1_to_4_is_2_5(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "v double")
    assert exact_quantiles(df, "v", [0.5]).first().quantile == 2.5


def test_row_ids_gapless_under_any_partitioning(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("a"), (F.col("id") % 11).alias("b"), "id")
    for parts in (1, 3, 17):
        ids = [r.rid for r in with_row_id(df.repartition(parts), "rid").collect()]
        assert sorted(ids) == list(range(1, 1001))


def test_ordered_index_follows_order(spark):
    rows = [(s, t) for s in (3, 1, 2) for t in (5, 4)]
    df = spark.createDataFrame(rows, "s long, t long")
    got = sorted((r.k, r.s, r.t) for r in with_ordered_index(df, "k", "s", ["t"]).collect())
    assert [(s, t) for _, s, t in got] == sorted(rows)


def test_sampling_exact_and_repeatable(spark):
    # Repeated rows on purpose: identical rows may both be drawn, but never more often than they occur.
    df = spark.createDataFrame([(i % 50, "x") for i in range(500)], "k long, t string").repartition(4)
    a = sample_n(df, 123, seed=1)
    b = sample_n(df.repartition(7), 123, seed=1)
    assert a.count() == 123
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    src = Counter(map(tuple, df.collect()))
    assert all(src[k] >= v for k, v in Counter(map(tuple, a.collect())).items())
    assert sample_n(df, 10_000, seed=1).count() == 500


def test_balance_and_split_sizes(spark):
    df = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(403)], "id long, y int")
    bal = balance_classes(df, "y", seed=3)
    counts = {r.y: r["count"] for r in bal.groupBy("y").count().collect()}
    assert counts == {0: 101, 1: 101}
    split = train_test_split(bal, 0.8, seed=3, key=["id"], rounding="floor")
    sets = {r.set: r["count"] for r in split.groupBy("set").count().collect()}
    assert sets == {"train": 161, "test": 41}
    rounded = train_test_split(spark.range(7), 0.5, seed=1, key=["id"], rounding="round")
    assert rounded.where("set = 'train'").count() == 4


def test_iqr_filter_and_scaling(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    kept = sorted(r.v for r in iqr_filter(df, "v").collect())
    assert kept == [1.0, 2.0, 3.0, 4.0]
    scaled = min_max_scale(df.where(F.col("v") < 50), "v", "s").orderBy("v").collect()
    assert [r.s for r in scaled] == [0.0, 1 / 3, 2 / 3, 1.0]
    const = min_max_scale(spark.createDataFrame([(5.0,), (5.0,)], "v double"), "v", "s")
    assert [r.s for r in const.collect()] == [None, None]


def test_modes_and_codes(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["b", "a", "b", "a", None, "c"])], "pos long, v string")
    assert mode_first_seen(df, "v", "pos").first().mode == "b"
    codes = {r.value: r.code for r in level_codes(df, ["v"]).collect()}
    assert codes == {"a": 1, "b": 2, "c": 3}


def test_missing_audit_counts_nulls_twice(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("x",)], "t string")
    r = missing_audit(df).first()
    assert (r.NA_Count, r.BlankString_Count, r.TotalMissing, r.missing_rows) == (1, 3, 4, 3)
    nc = {r.column: r.nulls for r in null_counts(spark.createDataFrame([(1.0, None), (float("nan"), "a")],
                                                                      "x double, y string")).collect()}
    assert nc == {"x": 1, "y": 1, "__total__": 2}


def test_rank_average_shares_ties(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 3.0), ("d", 1.0)], "k string, v double")
    got = {r.k: r.rank for r in rank_average(df, "v").collect()}
    assert got == {"a": 1.0, "b": 2.5, "c": 2.5, "d": 4.0}


def test_label_normalisation(spark):
    # Made-up pollutant labels with tab, no-break space and mixed case.
    df = spark.createDataFrame([(" pm25 ",), ("pm25\t",), (" Pm25",), ("no2",)], "p string")
    assert [r.n for r in df.select(normalize_label("p").alias("n")).collect()] == ["PM25", "PM25", "PM25", "NO2"]


def test_arithmetic_rules(spark):
    df = spark.createDataFrame([(2.0, 1.0), (4.0, 3.0), (6.0, 5.0), (7.0, -3.0), (1.0, 0.0), (None, 1.0)],
                               "a double, b double")
    out = df.select(*[arithmetic("a", op, "b").alias(n) for n, op in
                      (("add", "+"), ("div", "/"), ("mod", "%%"), ("pow", "^"))]).collect()
    assert [r.add for r in out[:3]] == [3.0, 7.0, 11.0]
    assert [r.mod for r in out[:4]] == [0.0, 1.0, 1.0, -2.0]
    assert out[4].div is None and out[4].mod is None and out[5].add is None


def _matrix(spark, rows):
    cells = [(1, i + 1, j + 1, float(v)) for i, row in enumerate(rows) for j, v in enumerate(row)]
    return spark.createDataFrame(cells, "pair_id long, i long, j long, value double")


def test_matrix_literals(spark):
    a = _matrix(spark, [[1, 3], [2, 4]])
    b = _matrix(spark, [[5, 7], [6, 8]])
    s = {(r.i, r.j): r.value for r in elementwise(a, b, ["pair_id"], "+").collect()}
    p = {(r.i, r.j): r.value for r in elementwise(a, b, ["pair_id"], "*").collect()}
    m = {(r.i, r.k): r.value for r in matmul(a, b, ["pair_id"]).collect()}
    assert s == {(1, 1): 6, (1, 2): 10, (2, 1): 8, (2, 2): 12}
    assert p == {(1, 1): 5, (1, 2): 21, (2, 1): 12, (2, 2): 32}
    assert m == {(1, 1): 23, (1, 2): 31, (2, 1): 34, (2, 2): 46}
    t = transpose(a)
    assert sorted(map(tuple, transpose(t).collect())) == sorted(map(tuple, a.collect()))


def test_matmul_matches_brute_force_over_pairs(spark):
    rng = np.random.default_rng(11)
    a_cells, b_cells = [], []
    for pair, (n, m, k) in {1: (7, 5, 6), 2: (3, 4, 2), 3: (2, 2, 2)}.items():
        a_cells += [(pair, i, j, float(rng.integers(-5, 6))) for i in range(1, n + 1) for j in range(1, m + 1)]
        if pair != 3:
            b_cells += [(pair, i, j, float(rng.integers(-5, 6))) for i in range(1, m + 1) for j in range(1, k + 1)]
    a_cells.remove(next(c for c in a_cells if c[:3] == (1, 2, 3)))
    b_cells = [(p, i, j, None if (p, i, j) == (2, 1, 2) else v) for p, i, j, v in b_cells]
    schema = "pair_id long, i long, j long, value double"
    a = spark.createDataFrame(a_cells, schema)
    b = spark.createDataFrame(b_cells, schema)
    terms = {}
    for pa, i, m, va in a_cells:
        for pb, mb, k, vb in b_cells:
            if pa == pb and m == mb:
                terms.setdefault((pa, i, k), []).append(None if va is None or vb is None else va * vb)
    want = {key: (None if any(t is None for t in ts) else sum(ts)) for key, ts in terms.items()}
    got = {(r.pair_id, r.i, r.k): r.value for r in matmul(a, b, ["pair_id"]).collect()}
    assert got == want
    assert not any(key[0] == 3 for key in got)


@pytest.mark.parametrize("size", [2, 512])
def test_matmul_in_blocks(spark, size):
    """Cells may repeat, be null, infinite or absent, whatever blocks they fall in."""
    rng = np.random.default_rng(5)
    a_cells, b_cells = ([(p, i, j, float(rng.integers(1, 6))) for p in (1, 2) for i in range(1, 8) for j in range(1, 8)
                         if rng.random() < 0.5] for _ in range(2))
    a_cells += [a_cells[0], (2, 3, 9, float("inf")), (2, 4, 9, None)]
    b_cells += [b_cells[0], (2, 9, 1, 2.0), (2, 9, 2, None)]
    schema = "pair_id long, i long, j long, value double"
    terms = {}
    for pair, i, m, x in a_cells:
        for other, n, k, y in b_cells:
            if (pair, m) == (other, n):
                terms.setdefault((pair, i, k), []).append(None if x is None or y is None else x * y)
    want = {key: None if None in found else sum(found) for key, found in terms.items()}
    product = matmul(spark.createDataFrame(a_cells, schema), spark.createDataFrame(b_cells, schema), ["pair_id"], size)
    assert {(r.pair_id, r.i, r.k): r.value for r in product.collect()} == want


def test_array_slices_and_margins(spark):
    cells = [(1, i, j, k, float(1 + (i - 1) + 3 * (j - 1) + 9 * (k - 1)))
             for i in range(1, 4) for j in range(1, 4) for k in range(1, 3)]
    arr = spark.createDataFrame(cells, "pair_id long, i long, j long, k long, value double")
    sl = [r.value for r in slice_cells(arr, ["pair_id"], {"i": 2, "k": 2}, "j").orderBy("pos").collect()]
    assert sl == [11.0, 14.0, 17.0]
    m = {(r.margin, r["index"]): r.total for r in reduce_margins(arr, ["pair_id"]).collect()}
    assert [m[("i", x)] for x in (1, 2, 3)] == [51.0, 57.0, 63.0]
    assert [m[("j", x)] for x in (1, 2, 3)] == [39.0, 57.0, 75.0]


def test_reshape_by_column_and_row(spark):
    vec = spark.createDataFrame([(1, p, float(p)) for p in range(1, 8)], "pair_id long, pos long, value double")
    bycol = {(r.i, r.j): r.value for r in reshape(vec, ["pair_id"], 3).collect()}
    byrow = {(r.i, r.j): r.value for r in reshape(vec, ["pair_id"], 3, byrow=True).collect()}
    assert bycol[(1, 1)] == 1 and bycol[(2, 1)] == 2 and bycol[(1, 2)] == 4 and bycol[(1, 3)] == 7
    assert byrow[(1, 1)] == 1 and byrow[(1, 2)] == 2 and byrow[(2, 1)] == 4 and byrow[(3, 1)] == 7


def test_generate_series_and_blank_defaults(spark):
    from aerolith.functions.text import default_if_blank
    from aerolith.sources.series import generate_series
    assert [r.value for r in generate_series(spark, 1, 2, 0.25).orderBy("pos").collect()] == [1, 1.25, 1.5, 1.75, 2]
    assert [r.value for r in generate_series(spark, 10, 1, -3).orderBy("pos").collect()] == [10, 7, 4, 1]
    df = spark.createDataFrame([(None,), ("",), ("2019-01-01T00:00:00Z",)], "t string")
    got = [r.d for r in df.select(default_if_blank("t", "2015-01-01T00:00:00Z").alias("d")).collect()]
    assert got == ["2015-01-01T00:00:00Z", "2015-01-01T00:00:00Z", "2019-01-01T00:00:00Z"]


def test_flag_above_median_and_level_order(spark):
    from aerolith.operators.prepare import flag_above_median
    from aerolith.operators.relational import order_levels
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5)], "v double")
    assert [r.f for r in flag_above_median(df, "v", "f").orderBy("v").collect()] == [0, 0, 0, 1, 1]
    summ = spark.createDataFrame([("a", 2.0, 1.0), ("b", 1.0, 5.0), ("c", 1.0, 3.0), (None, 1.0, 3.0)],
                                 "g string, med double, mean double")
    got = [r.g for r in order_levels(summ, "g", ["med", "mean"]).orderBy("level").collect()]
    assert got == ["c", None, "b", "a"]


def test_accuracy_and_confusion(spark):
    from aerolith.operators.classify import accuracy, confusion_matrix
    df = spark.createDataFrame([("x", "x"), ("x", "y"), ("y", "y"), ("y", "y")], "actual string, predicted string")
    assert accuracy(df, "actual", "predicted").first().accuracy == 0.75
    cm = {(r.predicted, r.actual): r.n for r in confusion_matrix(df, "actual", "predicted", ["x", "y", "z"]).collect()}
    assert len(cm) == 9 and cm[("x", "x")] == 1 and cm[("y", "x")] == 1 and cm[("y", "y")] == 2 and cm[("z", "z")] == 0


def test_cells_are_numbered_across_slices_and_laid_out_by_row(spark):
    rng = np.random.default_rng(5)
    rows = [(key, i, j, float(10 * i + j)) for key in (1, 2, None) for i in range(1, 8) for j in range(1, 6)
            if rng.random() < 0.7]
    numbered = number_cells(spark.createDataFrame(rows, "m long, i long, j long, value double"), ["m"], ["i", "j"])
    laid = {(r.m, r.i, r.j): r.value for r in reshape(numbered.select("m", "pos", "value"), ["m"], 3, byrow=True).collect()}
    expected = {}
    for key in (1, 2, None):
        values = [r[3] for r in rows if r[0] == key]
        width = -(-len(values) // 3)
        expected |= {(key, p // width + 1, p % width + 1): v for p, v in enumerate(values)}
    assert laid == expected


def test_look_up_spreads_a_frequent_key_without_sorting(spark):
    from aerolith.operators.relational import look_up
    rows = spark.range(3000).selectExpr("if(id % 10 = 0, id, 7) AS k", "id AS v").union(spark.sql("SELECT CAST(NULL AS LONG), -1L"))
    table = spark.sql("SELECT * FROM VALUES (7L, 'a'), (10L, 'b'), (NULL, 'c') AS t(k, name)")
    found = look_up(rows, table, "k")
    assert {tuple(r) for r in found.groupBy("name").count().collect()} == {("a", 2700), ("b", 1), (None, 300)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan and "_part" in plan
    listed = look_up(rows.selectExpr("array(k) AS k", "v"), table.selectExpr("array(k) AS k", "name"), "k")
    assert listed.where("name = 'c'").count() == 1
