"""Exact per-group quantiles that scale with the size of a group.

``percentile``/``median`` aggregates keep a group's distinct values in one
task's memory, which a category holding a third of the catalog would blow up.
Here each group's values are first counted per distinct value (a partial,
map-side aggregate), then ranked with a running sum inside a sorted window
(spillable), so only the handful of rows around each requested rank survive
to the final aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FRACTION = T.DecimalType(12, 10)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Mapping[str, float],
    count_col: str = "n",
    as_double: bool = True,
    weight_col: str | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles per group, at position ``(n - 1) * p``.

    Returns one row per group with ``count_col`` (non-NULL values) and one
    column per entry of ``probs``.  A decimal input keeps exact decimal
    arithmetic for the interpolation; the results are doubles unless
    ``as_double`` is false, which keeps the decimal for exact rounding.
    ``weight_col`` says how often a row's value counts.
    """
    groups = list(group_cols)
    values = df.where(F.col(value_col).isNotNull())
    counted = values.groupBy(*groups, value_col).agg((F.sum(weight_col) if weight_col else F.count(F.lit(1))).alias("_c"))
    ordered = Window.partitionBy(*groups).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    ranked = (
        counted.withColumn("_end", F.sum("_c").over(ordered))
        .withColumn("_start", F.col("_end") - F.col("_c"))
        .withColumn("_n", F.sum("_c").over(whole))
    )
    aggs: list[Column] = [F.first("_n").alias(count_col)]
    is_decimal = isinstance(df.schema[value_col].dataType, T.DecimalType)
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        at_lo = (F.col("_start") <= lo) & (lo < F.col("_end"))
        at_hi = (F.col("_start") <= hi) & (hi < F.col("_end"))
        ranked = ranked.withColumn(f"_lo_{name}", F.when(at_lo, F.col(value_col)))
        ranked = ranked.withColumn(f"_hi_{name}", F.when(at_hi, F.col(value_col)))
        ranked = ranked.withColumn(f"_f_{name}", (pos - lo).cast(_FRACTION if is_decimal else T.DoubleType()))
        aggs.append(F.max(f"_lo_{name}").alias(f"_lo_{name}"))
        aggs.append(F.max(f"_hi_{name}").alias(f"_hi_{name}"))
        aggs.append(F.first(f"_f_{name}").alias(f"_f_{name}"))
    # Only rows that hold a requested rank matter for the final aggregate.
    keep = None
    for name in probs:
        hit = F.col(f"_lo_{name}").isNotNull() | F.col(f"_hi_{name}").isNotNull()
        keep = hit if keep is None else keep | hit
    result = ranked.where(keep).groupBy(*groups).agg(*aggs)
    out = [F.col(c) for c in groups] + [F.col(count_col)]
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_f_{name}")
        value = lo_v + frac * (hi_v - lo_v)
        out.append((value.cast(T.DoubleType()) if as_double else value).alias(name))
    return result.select(*out)


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, name: str = "median", as_double: bool = True
) -> DataFrame:
    """Middle value per group, or the mean of the two middle values."""
    return exact_quantiles(df, group_cols, value_col, {name: 0.5}, as_double=as_double)
