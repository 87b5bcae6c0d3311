"""Exact quantiles of very large groups without holding a group in one task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in
memory, which is fine for a month of one city's station-days and impossible
for a month of a continent's.  :func:`exact_quantiles` finds the same order
statistics in two passes and without sorting the data:

1. A mergeable quantile sketch (``percentile_approx``) per group gives, for
   each wanted rank, two values that bracket it: the sketch's rank error is
   at most ``n / accuracy``, and the brackets are taken several times that
   distance below and above the wanted quantile.
2. One aggregation counts, per group and quantile, the values below the
   lower bracket and the distinct values inside the bracket (with their
   multiplicities).  The wanted order statistics are found among those few
   values by a running count.

Every step is an aggregation with map-side combining; the only data kept per
group is the sketch and the values inside the brackets, about
``10 * n / accuracy`` of them (a group of at most ``accuracy`` values is
tallied whole).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sketch accuracy: the rank error of ``percentile_approx`` is n / ACCURACY.
ACCURACY = 100_000
#: Bracket half-width, in multiples of the sketch's rank error.
MARGIN = 5


def exact_quantiles(values: DataFrame, groups: Sequence[str], value: str,
                    qs: Sequence[float], few_groups: bool = False,
                    accuracy: int = ACCURACY) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group.

    For ``n`` values sorted ``x1 <= ... <= xn`` and ``h = (n - 1) q`` the
    quantile interpolates between ``x[floor h + 1]`` and ``x[ceil h + 1]``,
    the rule of ``percentile``.  Null values are ignored.  Output: the group
    columns, ``n`` and one column ``q<i>`` per requested quantile, in order.

    ``few_groups`` states that the number of groups has a small bound (such
    as periods times metrics), so the bracket table (one row per group and
    quantile) is broadcast to the scan; otherwise adaptive execution chooses
    the join from measured sizes.
    """
    width = MARGIN / accuracy
    probes = sorted({min(max(q + s * width, 0.0), 1.0) for q in qs for s in (-1, 1)})
    at = {p: i for i, p in enumerate(probes)}
    present = values.where(F.col(value).isNotNull()).select(*groups, value)

    sketch = present.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probes, accuracy).alias("_probe"))
    rows = []
    for i, q in enumerate(qs):
        low_p, high_p = min(max(q - width, 0.0), 1.0), min(max(q + width, 0.0), 1.0)
        rows.append(F.struct(
            F.lit(i).alias("qi"), F.lit(float(q)).alias("q"),
            # no lower bound at the bottom of the range, no upper bound at the top
            (F.lit(None).cast("double") if q - width <= 0 else F.col("_probe")[at[low_p]]).alias("_lower"),
            (F.lit(None).cast("double") if q + width >= 1 else F.col("_probe")[at[high_p]]).alias("_upper")))
    # A group of at most ``accuracy`` values is tallied whole (no brackets);
    # above that, one rank step (1/n) is smaller than the bracket half-width,
    # so the bracket holds both neighbours the interpolation needs.
    large = F.col("n") > accuracy
    brackets = (sketch.select(*groups, "n", F.inline(F.array(*rows)))
                .withColumn("h", (F.col("n") - 1) * F.col("q"))
                .select(*groups, "n", "qi",
                        F.when(large, F.col("_lower")).alias("_lower"),
                        F.when(large, F.col("_upper")).alias("_upper"),
                        (F.floor("h") + 1).cast("long").alias("lo"),
                        (F.ceil("h") + 1).cast("long").alias("hi"),
                        (F.col("h") - F.floor("h")).alias("frac")))
    side = F.broadcast(brackets) if few_groups else brackets

    v = F.col(value)
    below = F.col("_lower").isNotNull() & (v < F.col("_lower"))
    above = F.col("_upper").isNotNull() & (v > F.col("_upper"))
    # null key: the count of values below the bracket; other keys: bracket values
    tallied = (present.join(side.select(*groups, "qi", "_lower", "_upper"), list(groups))
               .where(~above)
               .groupBy(*groups, "qi", F.when(~below, v).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c")))
    under = tallied.where(F.col("_v").isNull()).select(*groups, "qi", F.col("_c").alias("_below"))
    inside = tallied.where(F.col("_v").isNotNull())
    running = Window.partitionBy(*groups, "qi").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cum", F.sum("_c").over(running))
    found = (inside.join(brackets, [*groups, "qi"]).join(under, [*groups, "qi"], "left")
             .withColumn("_rank_end", F.coalesce("_below", F.lit(0)) + F.col("_cum"))
             .groupBy(*groups, "n", "qi", "lo", "hi", "frac")
             .agg(F.min(F.when(F.col("_rank_end") >= F.col("lo"), F.col("_v"))).alias("x_lo"),
                  F.min(F.when(F.col("_rank_end") >= F.col("hi"), F.col("_v"))).alias("x_hi")))
    interp = found.select(*groups, "n", "qi",
                          F.when(F.col("lo") == F.col("hi"), F.col("x_lo"))
                          .otherwise((1 - F.col("frac")) * F.col("x_lo") + F.col("frac") * F.col("x_hi"))
                          .alias("v"))
    return interp.groupBy(*groups, "n").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("v"))).alias(f"q{i}") for i in range(len(qs))])
