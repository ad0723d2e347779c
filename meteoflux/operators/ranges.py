"""Point-in-range joins expressed as bucketed equi-joins.

Spark has no interval join operator. A range [lo, hi) is exploded into the
fixed-width buckets it spans, each point gets its bucket, and the two sides
meet in an equi-join on (keys, bucket) followed by the exact range test. The
exploded side grows with the total span / width plus the number of ranges,
not with the number of points, and the join shuffles on the bucket like any
hash join, so a hot key spreads over many buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(x: Column, width: Column) -> Column:
    return F.floor(x / width).cast("long")


def merged_ranges(ranges: DataFrame, keys: Sequence[str], lo: str, hi: str) -> DataFrame:
    """Ranges [lo, hi) of the same keys with those that overlap or adjoin made one; empty ranges are dropped."""
    order = Window.partitionBy(*keys).orderBy(lo, hi)
    reached = F.max(hi).over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.where(F.col(hi) > F.col(lo)).withColumn("_apart", F.coalesce(F.col(lo) > reached, F.lit(True)))
    numbered = apart.withColumn("_run", F.count_if("_apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_run").agg(F.min(lo).alias(lo), F.max(hi).alias(hi)).drop("_run")


def join_points_to_ranges(
    points: DataFrame,
    point: str,
    ranges: DataFrame,
    lo: str,
    hi: str,
    width: int | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Inner-join each point to every range of the same keys with lo <= point < hi.

    ``lo`` and ``hi`` are integral; empty ranges (hi <= lo) match nothing.
    Without a ``width`` the bucket width is the mean range length (a scalar
    aggregate over the ranges), so a typical range spans one or two buckets and
    a bucket holds one or two ranges: each point is tested against a handful of
    ranges and the exploded side stays about twice the number of ranges.
    """
    spans = ranges.where(F.col(hi) > F.col(lo))
    if width is None:
        w = spans.select(F.greatest(F.lit(1.0), F.avg(F.col(hi) - F.col(lo))).cast("long")).scalar()
    else:
        w = F.lit(width)
    spans = spans.withColumn(
        "_bucket", F.explode(F.sequence(_bucket(F.col(lo), w), _bucket(F.col(hi) - 1, w)))
    )
    tagged = points.withColumn("_bucket", _bucket(F.col(point), w))
    joined = tagged.join(spans, [*keys, "_bucket"])
    return joined.where((F.col(point) >= F.col(lo)) & (F.col(point) < F.col(hi))).drop("_bucket")
