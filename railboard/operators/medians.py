"""Exact medians of groups of any size.

``percentile`` keeps all distinct values of a group in one task, which times to the microsecond soon fill. Here
values are first counted by whole units. Only the one or two units that hold the middle are then looked at value by
value, so no task ever holds a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_medians(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``keys`` and the median of ``value`` as ``name``; the mean of the middle two where their number is even.

    ``rows`` is read twice. NULL values are left out.
    """
    known = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"), F.floor(value).alias("_unit"))
    group = Window.partitionBy(*keys)
    counts = known.groupBy(*keys, "_unit").agg(F.count("*").alias("_n"))
    total = F.sum("_n").over(group)
    ranks = counts.select(
        *keys,
        "_unit",
        "_n",
        (F.sum("_n").over(group.orderBy("_unit")) - F.col("_n")).alias("_before"),
        F.floor((total - 1) / 2).alias("_low"),
        F.floor(total / 2).alias("_high"),
    )
    middle = (F.col("_before") <= F.col("_high")) & (F.col("_before") + F.col("_n") > F.col("_low"))
    units = ranks.where(middle).drop("_n")
    near = known.join(units, [*keys, "_unit"]).groupBy(*keys, "_unit", "_before", "_low", "_high", "_value").agg(F.count("*").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys, "_unit").orderBy("_value"))
    picked = near.withColumn("_before", F.col("_before") + upto - F.col("_n")).where(middle)
    return picked.groupBy(*keys).agg(F.avg("_value").alias(name))
