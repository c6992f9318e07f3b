"""Gini, Nakamoto and Lorenz operators on small hand-made groups."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakelens.operators.concentration import concentration, lorenz_points, value_runs

GINI_CASES = [
    ([5], 0.0),
    ([3, 3, 3, 3], 0.0),
    ([0, 0, 0], 0.0),
    ([1, 2, 3, 4], 0.249999990000),
    ([0.1, 0.2, 0.3, 0.4], 0.249999900000),
    ([0, 0, 0, 10], 0.749999970000),
    ([-5, 0, 5], 0.444444435556),
    ([1, 1, 2, 2, 10], 0.474999985156),
]

NAKAMOTO_CASES = [
    ([33, 33, 33, 1], 1),
    ([32, 32, 32, 4], 2),
    ([1] * 10, 4),
    ([1] * 100, 33),
]


def _frame(spark, groups):
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    return spark.createDataFrame(rows, "g string, v double")


def _gini_by_definition(values, eps=1e-7):
    x = sorted(float(v) for v in values)
    m = min(x[0], 0.0)
    y = [v - m + eps for v in x]
    n = len(y)
    return sum((2 * (i + 1) - n - 1) * yi for i, yi in enumerate(y)) / (n * sum(y))


@pytest.mark.parametrize("buckets", [1, 4])
def test_gini_golden(spark, buckets):
    groups = {str(i): vals for i, (vals, _) in enumerate(GINI_CASES)}
    got = {r.g: r.gini for r in concentration(_frame(spark, groups), ["g"], "v", buckets=buckets).collect()}
    for i, (_, want) in enumerate(GINI_CASES):
        assert got[str(i)] == pytest.approx(want, abs=1e-11)


@pytest.mark.parametrize("integral", [True, False])
def test_nakamoto_golden(spark, integral):
    rows = [(str(i), v) for i, (vals, _) in enumerate(NAKAMOTO_CASES) for v in vals]
    schema = "g string, v bigint" if integral else "g string, v double"
    df = spark.createDataFrame([(g, v if integral else float(v)) for g, v in rows], schema)
    got = {r.g: r.k for r in concentration(df, ["g"], "v", nakamoto={"k": 0.33}).collect()}
    for i, (_, want) in enumerate(NAKAMOTO_CASES):
        assert got[str(i)] == want


def test_nakamoto_never_falls_as_threshold_rises(spark):
    df = _frame(spark, {"a": [5, 1, 1, 9, 3, 3, 7, 2]})
    thresholds = {f"k{int(p * 100)}": p for p in (0.1, 0.33, 0.5, 0.51, 0.9, 1.0)}
    row = concentration(df, ["g"], "v", nakamoto=thresholds).first()
    ks = [row[name] for name in thresholds]
    assert ks == sorted(ks)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=20), min_size=1, max_size=12))
def test_gini_equals_definition_and_forms_agree(spark, values):
    df = _frame(spark, {"a": values, "b": values[::-1] + [7]})
    plain = {r.g: r.gini for r in concentration(df, ["g"], "v", buckets=1).collect()}
    bucketed = {r.g: r.gini for r in concentration(df.repartition(3), ["g"], "v", buckets=5).collect()}
    assert plain["a"] == pytest.approx(_gini_by_definition(values), abs=1e-12)
    assert plain["b"] == pytest.approx(_gini_by_definition(values[::-1] + [7]), abs=1e-12)
    assert bucketed == pytest.approx(plain, abs=1e-12)


def test_pairwise_definition_without_epsilon(spark):
    values = [1.0, 4.0, 4.0, 9.0, 2.5]
    pairwise = sum(abs(a - b) for a, b in itertools.product(values, values)) / (2 * len(values) ** 2 * (
        sum(values) / len(values)))
    got = concentration(_frame(spark, {"a": values}), ["g"], "v", epsilon=0.0).first().gini
    assert got == pytest.approx(pairwise, abs=1e-12)


def test_weighted_runs_equal_repeated_rows(spark):
    weighted = spark.createDataFrame([("a", 1.0, 2), ("a", 3.0, 0), ("a", 5.0, 3)], "g string, v double, w int")
    repeated = _frame(spark, {"a": [1.0, 1.0, 5.0, 5.0, 5.0]})
    a = value_runs(weighted, ["g"], "v", weight="w").orderBy("x").collect()
    b = value_runs(repeated, ["g"], "v").orderBy("x").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_lorenz_ends_at_one_and_never_falls(spark):
    df = _frame(spark, {"a": [1, 1, 2, 5, 5, 9]})
    pts = lorenz_points(df, ["g"], "v").orderBy("v").collect()
    assert pts[-1].population_share == pytest.approx(1.0)
    assert pts[-1].value_share == pytest.approx(1.0)
    shares = [p.value_share for p in pts]
    assert shares == sorted(shares)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(min_value=0.001, max_value=50.0, allow_nan=False), min_size=1, max_size=10))
def test_shares_from_raw_runs_equal_explicit_shares(spark, values):
    from pyspark.sql import functions as F

    from stakelens.operators.concentration import share_of_total

    df = _frame(spark, {"a": values, "b": [v * 3 for v in values] + [1.0]})
    direct = {r.g: (r.gini, r.k, r.top) for r in concentration(
        df, ["g"], "v", nakamoto={"k": 0.33}, as_shares=True).collect()}
    shares = share_of_total(df, ["g"], "v", share="s").select("g", F.col("s").alias("v"))
    explicit = {r.g: (r.gini, r.k, r.top) for r in concentration(shares, ["g"], "v", nakamoto={"k": 0.33}).collect()}
    for g in direct:
        assert direct[g][0] == pytest.approx(explicit[g][0], abs=1e-12)
        assert direct[g][1] == explicit[g][1]
        assert direct[g][2] == pytest.approx(explicit[g][2])


def test_slice_period_and_budget(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from stakelens.functions import allocate_budget
    from stakelens.operators.temporal import slice_period

    df = spark.createDataFrame([(dt.date(2025, 2, 13), 0.25), (dt.date(2025, 2, 20), 0.75)], "date date, s double")
    rows = slice_period(df, "2025-02-20").select(allocate_budget(F.col("s"), 1296.0).alias("x")).collect()
    assert [r.x for r in rows] == [972.0]
