"""Concentration measures over groups: Gini, Nakamoto, Lorenz curve, shares.

All measures are computed from *value runs*: one row per distinct value of a
group with its multiplicity ``c`` and the number of rows ``b`` strictly below
it.  With ascending values the Gini numerator is
``sum_i (2i - n - 1) x_i``; a run of ``c`` copies of ``x`` above ``b`` rows
contributes ``x * c * (2b + c - n)``, so tied values need no order among
themselves and the groups shrink to their distinct values before any sort.

Ranking inside a group needs an order.  A plain window over the group would
put a whole group (one date of a pooled panel, say) on one task.  The
bucketed form instead splits the value axis at global approximate quantiles
of the distinct values, so every (group, bucket) cell holds at most about
``1 / buckets`` of all distinct values wherever a hot group sits; the cells'
own prefix sums are tiny.  Both forms give identical results.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakelens.operators.dedup import join_on_keys

GINI_EPSILON = 1e-7
DEFAULT_BUCKETS = 16
_QUANTILE_ACCURACY = 10000

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing


def value_runs(df: DataFrame, keys: Sequence[str], value: str, *, buckets: int = DEFAULT_BUCKETS,
               weight: str | None = None) -> DataFrame:
    """Distinct values per group with their ascending position.

    Returns ``keys``, ``x`` (the value), ``c`` (copies), ``below`` (rows of
    the group with a smaller value), ``mass_below`` (their sum), ``n`` (rows
    of the group), ``total`` (sum of the group) and ``vmin`` (its minimum).
    Null values are ignored.  Integral inputs keep exact integer sums.  With
    ``weight`` (a non-negative integer column) each row counts that many
    times, as for resampling with replacement.
    """
    keys = list(keys)
    copies = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight).cast("long"))
    runs = (df.where(F.col(value).isNotNull())
            .groupBy(*keys, F.col(value).alias("x"))
            .agg(copies.alias("c")))
    if weight is not None:
        runs = runs.where(F.col("c") > 0)
    weighted = F.col("x") * F.col("c")
    if buckets <= 1:
        ordered = Window.partitionBy(*keys).orderBy("x")
        before = ordered.rowsBetween(_UNB, -1)
        whole = ordered.rowsBetween(_UNB, _UNF)
        return runs.select(
            *keys, "x", "c",
            F.coalesce(F.sum("c").over(before), F.lit(0)).alias("below"),
            F.coalesce(F.sum(weighted).over(before), F.lit(0)).alias("mass_below"),
            F.sum("c").over(whole).alias("n"),
            F.sum(weighted).over(whole).alias("total"),
            F.min("x").over(whole).alias("vmin"))

    cuts = [i / buckets for i in range(1, buckets)]
    bounds = runs.agg(F.percentile_approx(F.col("x").cast("double"), cuts, _QUANTILE_ACCURACY)).scalar()
    xd = F.col("x").cast("double")
    bucket = sum((F.when(xd > F.element_at("_bounds", i), 1).otherwise(0) for i in range(1, buckets)), F.lit(0))
    runs = runs.withColumn("_bounds", bounds).withColumn("_bucket", bucket).drop("_bounds")
    cell_keys = keys + ["_bucket"]
    cells = (runs.groupBy(*cell_keys)
             .agg(F.sum("c").alias("_cell_rows"), F.sum(weighted).alias("_cell_mass"),
                  F.min("x").alias("_cell_min")))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    before = by_bucket.rowsBetween(_UNB, -1)
    whole = by_bucket.rowsBetween(_UNB, _UNF)
    cells = cells.select(
        *cell_keys,
        F.coalesce(F.sum("_cell_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_cell_mass").over(before), F.lit(0)).alias("_mass_before"),
        F.sum("_cell_rows").over(whole).alias("n"),
        F.sum("_cell_mass").over(whole).alias("total"),
        F.min("_cell_min").over(whole).alias("vmin"))
    runs = join_on_keys(runs, cells, cell_keys)
    within = Window.partitionBy(*cell_keys).orderBy("x").rowsBetween(_UNB, -1)
    return runs.select(
        *keys, "x", "c",
        (F.col("_rows_before") + F.coalesce(F.sum("c").over(within), F.lit(0))).alias("below"),
        (F.col("_mass_before") + F.coalesce(F.sum(weighted).over(within), F.lit(0))).alias("mass_below"),
        "n", "total", "vmin")


def _gini_numerator() -> Column:
    """Sum over runs of ``x * c * (2 * below + c - n)``, in double."""
    x = F.col("x").cast("double")
    return F.sum(x * F.col("c").cast("double")
                 * (F.lit(2) * F.col("below") + F.col("c") - F.col("n")).cast("double"))


def _fraction(threshold: float) -> Fraction:
    return Fraction(str(threshold)).limit_denominator(1_000_000)


def _nakamoto_run_count(threshold: float, exact: bool) -> Column:
    """Entities a run contributes to the smallest top set reaching ``threshold``.

    With runs ascending, ``above`` is the mass of all larger values.  The run
    contributes ``clamp(ceil((p * total - above) / x), 0, c)``.  Integral
    values use exact integer arithmetic on ``p = num / den``.
    """
    c, x = F.col("c"), F.col("x")
    above = F.col("total") - F.col("mass_below") - x * c
    if exact:
        p = _fraction(threshold)
        need = F.lit(p.numerator) * F.col("total") - F.lit(p.denominator) * above
        step = F.lit(p.denominator) * x
        needed = F.floor((need + step - F.lit(1)) / step)
        return (F.when(need <= 0, F.lit(0))
                .when(x <= 0, c)
                .otherwise(F.least(needed.cast("long"), c)))
    need = F.lit(threshold) * F.col("total").cast("double") - above.cast("double")
    return (F.when(need <= 0, F.lit(0))
            .when(x <= 0, c)
            .otherwise(F.least(F.ceil(need / x.cast("double")).cast("long"), c)))


def concentration_from_runs(runs: DataFrame, keys: Sequence[str], *, epsilon: float = GINI_EPSILON,
                            nakamoto: dict[str, float] | None = None, exact: bool | None = None,
                            as_shares: bool = False) -> DataFrame:
    """Per group: ``gini``, ``n``, ``total``, ``top`` and Nakamoto columns.

    Gini follows ``sum (2i - n - 1) y_i / (n * sum y)`` with
    ``y = x - min(x_1, 0) + epsilon``; since the weights sum to zero the shift
    only enters the denominator.  A group with zero total has null Nakamoto
    coefficients (and, with ``epsilon = 0``, a null Gini).

    With ``as_shares`` the measures are those of ``x / total`` (each value's
    share of its group): dividing by a positive total keeps the order and
    the ties, so the runs of the raw values serve as they are and only the
    sums are rescaled; ``top`` is then the largest share.
    """
    keys = list(keys)
    if as_shares:
        t = F.col("total").cast("double")
        runs = runs.select(*keys, F.try_divide(F.col("x"), t).alias("x"), "c", "below",
                           F.try_divide(F.col("mass_below"), t).alias("mass_below"), "n",
                           F.try_divide(F.col("total"), t).alias("total"),
                           F.try_divide(F.col("vmin"), t).alias("vmin"))
        exact = False
    if exact is None:
        exact = isinstance(runs.schema["x"].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    numerator = _gini_numerator()
    n = F.max("n")
    total = F.max("total").cast("double")
    shift = F.least(F.max("vmin").cast("double"), F.lit(0.0))
    denominator = n.cast("double") * (total - n.cast("double") * shift + n.cast("double") * F.lit(epsilon))
    aggs = [
        F.try_divide(numerator, denominator).alias("gini"),
        n.alias("n"),
        F.max("total").alias("total"),
        F.max("x").alias("top"),
    ]
    for name, threshold in (nakamoto or {}).items():
        k = F.sum(_nakamoto_run_count(threshold, exact))
        aggs.append(F.when(F.max("total") > 0, k).cast("long").alias(name))
    return runs.groupBy(*keys).agg(*aggs)


def concentration(df: DataFrame, keys: Sequence[str], value: str, *, epsilon: float = GINI_EPSILON,
                  nakamoto: dict[str, float] | None = None, buckets: int = DEFAULT_BUCKETS,
                  as_shares: bool = False) -> DataFrame:
    """Gini (and optional Nakamoto coefficients) of ``value`` per group.

    With ``as_shares``, of each value's share of its group's total, without
    a separate share computation (see ``concentration_from_runs``).
    """
    runs = value_runs(df, keys, value, buckets=buckets)
    return concentration_from_runs(runs, keys, epsilon=epsilon, nakamoto=nakamoto, as_shares=as_shares)


def herfindahl(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Herfindahl-Hirschman index per group: the sum of squared shares of ``value``.

    Computed as ``sum(x^2) / sum(x)^2`` in one aggregation.  ``effective`` is
    ``1 / hhi``, the number of equal members with the same index; ``n`` counts rows.
    """
    x = F.col(value).cast("double")
    sums = df.groupBy(*keys).agg(F.sum(x * x).alias("_squares"), F.sum(x).alias("_total"), F.count(F.lit(1)).alias("n"))
    hhi = F.try_divide(F.col("_squares"), F.col("_total") * F.col("_total"))
    return sums.select(*keys, hhi.alias("hhi"), F.try_divide(F.lit(1.0), hhi).alias("effective"), "n")


def lorenz_points(df: DataFrame, keys: Sequence[str], value: str, *, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Lorenz curve per group: one point per distinct value."""
    runs = value_runs(df, keys, value, buckets=buckets)
    at_or_below = F.col("below") + F.col("c")
    mass = F.col("mass_below") + F.col("x") * F.col("c")
    return runs.select(*keys, F.col("x").alias(value), at_or_below.alias("at_or_below"),
                       (at_or_below / F.col("n")).alias("population_share"),
                       F.try_divide(mass.cast("double"), F.col("total").cast("double")).alias("value_share"))


def share_of_total(df: DataFrame, keys: Sequence[str], value: str, share: str = "share",
                   total: str | None = None) -> DataFrame:
    """Add ``value`` divided by its group's total.

    The totals are a grouped aggregate joined back on the keys rather than a
    window, so no group is gathered onto one task; the aggregate has one row
    per group and AQE broadcasts it when its measured size is small.
    """
    keys = list(keys)
    total_name = total or "_group_total"
    totals = df.groupBy(*keys).agg(F.sum(value).alias(total_name))
    out = join_on_keys(df, totals, keys).withColumn(share, F.try_divide(F.col(value), F.col(total_name)))
    return out if total else out.drop(total_name)


def positive(col: str) -> Column:
    """``col > 0`` that is false for null and NaN."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)
