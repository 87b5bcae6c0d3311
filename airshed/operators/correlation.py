"""Correlations, weather rules and the PM2.5-on-weather regression.

Pearson coefficients use :func:`airshed.functions.pearson`: pairwise-complete
rows, NaN as missing, null for fewer than two rows or a constant side.  The
rule threshold (-0.2) and its strictness follow the dashboard's findings.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.expressions import is_present, pearson, round2
from airshed.schemas import METRICS

#: A weather rule fires when its correlation is strictly below this value.
RULE_THRESHOLD = -0.2

#: Weather rules: name -> the metric correlated with daily PM2.5.
WEATHER_RULES = {"cold": "avg_temperature", "low_humidity": "avg_humidity"}


def correlation_matrix(daily: DataFrame, by: Sequence[str] = (),
                       metrics: Sequence[str] = METRICS) -> DataFrame:
    """Pearson matrix of the metrics, one row per ordered pair, rounded to 2 places.

    Each row is unpivoted into the upper-triangle pairs (15 for 5 metrics)
    and one three-moment aggregate runs per pair, instead of 45 aggregates
    side by side; the partial aggregation still combines map-side, so the
    shuffle carries one row per pair (and group) per task.  The lower
    triangle mirrors the upper.  ``by`` computes one matrix per group, e.g.
    per year.  Without ``by`` every pair has its row, null for fewer than two
    complete days, even when the table is empty.
    """
    if not by:
        # a day without measures adds the pairs to an empty table and nothing to any coefficient
        blank = daily.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(m) for m in metrics])
        daily = daily.select(*metrics).unionByName(blank)
    pairs = list(combinations_with_replacement(range(len(metrics)), 2))
    cells = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                 F.col(metrics[i]).alias("x"), F.col(metrics[j]).alias("y"))
        for i, j in pairs
    ])
    upper = (daily.select(*by, F.inline(cells))
             .groupBy(*by, "i", "j").agg(pearson("x", "y").alias("r")))
    both = F.when(F.col("i") == F.col("j"), F.array(F.struct(F.col("i").alias("a"), F.col("j").alias("b")))) \
        .otherwise(F.array(F.struct(F.col("i").alias("a"), F.col("j").alias("b")),
                           F.struct(F.col("j").alias("a"), F.col("i").alias("b"))))
    names = F.array(*[F.lit(m) for m in metrics])
    return (upper.select(*by, "r", F.explode(both).alias("cell"))
            .select(*by, F.element_at(names, F.col("cell.a") + 1).alias("metric_x"),
                    F.element_at(names, F.col("cell.b") + 1).alias("metric_y"),
                    round2("r").alias("correlation")))


def weather_correlations(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unrounded Pearson of PM2.5 with temperature and with humidity.

    Without ``by`` this is one row over the whole table (nulls when empty);
    with ``by=('location',)`` one row per station with its row count ``days``.
    """
    aggs = [pearson("avg_PM2_5", "avg_temperature").alias("pm25_temperature"),
            pearson("avg_PM2_5", "avg_humidity").alias("pm25_humidity")]
    if by:
        aggs.insert(0, F.count(F.lit(1)).alias("days"))
    return daily.groupBy(*by).agg(*aggs)


def fired_rules(correlations: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The weather rules that fire, one row per (keys, rule) with the firing value."""
    col_of = {"cold": "pm25_temperature", "low_humidity": "pm25_humidity"}
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(c).alias("correlation"))
                     for rule, c in col_of.items()])
    return (correlations.select(*keys, F.inline(rows))
            .where(F.col("correlation") < F.lit(RULE_THRESHOLD)))


def pm25_weather_regression(daily: DataFrame) -> DataFrame:
    """Least-squares fit of PM2.5 on temperature and humidity, with r2.

    Solved in closed form from one pass of mergeable moments: the means and
    the centred (co)variances computed by Spark's numerically stable
    covariance aggregates.  With centred moments ``S``:

        b = S_xx^-1 S_xy,  intercept = mean_y - b . mean_x,
        r2 = (b . S_xy) / S_yy

    Coefficients are null for fewer than three rows or collinear predictors
    (determinant within 1e-12 of the product of variances); r2 is also null
    when PM2.5 is constant.
    """
    y, x1, x2 = "avg_PM2_5", "avg_temperature", "avg_humidity"
    complete = daily.where(is_present(y) & is_present(x1) & is_present(x2))
    m = complete.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.covar_samp(x1, x1).alias("s11"), F.covar_samp(x2, x2).alias("s22"),
        F.covar_samp(x1, x2).alias("s12"), F.covar_samp(x1, y).alias("s1y"),
        F.covar_samp(x2, y).alias("s2y"), F.covar_samp(y, y).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    ok = (F.col("rows") >= 3) & (F.abs(det) > F.lit(1e-12) * F.col("s11") * F.col("s22"))
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    fitted = m.select(
        "rows", "my", "m1", "m2", "s1y", "s2y", "syy",
        F.when(ok, b1).alias("coef_temperature"),
        F.when(ok, b2).alias("coef_humidity"),
    )
    return fitted.select(
        "rows",
        (F.col("my") - F.col("coef_temperature") * F.col("m1")
         - F.col("coef_humidity") * F.col("m2")).alias("intercept"),
        "coef_temperature", "coef_humidity",
        F.try_divide(F.col("coef_temperature") * F.col("s1y")
                     + F.col("coef_humidity") * F.col("s2y"), F.col("syy")).alias("r2"),
    )
