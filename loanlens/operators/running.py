"""Running sums over a table of any size, in global order.

A window over all rows runs in one task. Here rows are range-partitioned in the wanted order
and stored with their partition's number. Each partition is summed up, one small row for each;
the totals of those before it are handed to every partition, which adds its own running sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.storage import stored

PART = "_part"


def running_sums(df: DataFrame, order: Sequence[str], sums: Sequence[str], within: Sequence[str] = (),
                 ahead: Sequence[str] = ()) -> DataFrame:
    """Adds ``before_<c>``, the sum of c over all earlier rows, for each column of ``sums``, and
    ``next_<c>``, the next row's value or NULL at the end, for each of ``ahead``.

    Rows are in ascending ``order`` within each group of ``within``, whose columns hold no NULL.
    A group may span any number of partitions. Rows equal in ``order`` land in one partition and
    follow each other in no fixed order, so group them first where they may be many.
    """
    ranged = df.repartitionByRange(*within, *order).withColumn(PART, F.spark_partition_id())
    rows = stored(ranged, "running-sums")
    group = [*within, PART]
    # One constant group stands for all rows where no other is named.
    whole = Window.partitionBy(*within or [F.lit(0)]).orderBy(PART)
    local = Window.partitionBy(*group).orderBy(*order)
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*group).agg(
        *[F.sum(c).alias(f"total_{c}") for c in sums],
        *[F.min_by(c, F.struct(*order)).alias(f"first_{c}") for c in ahead]).select(
        *group, *[F.coalesce(F.sum(f"total_{c}").over(earlier(whole)), F.lit(0)).alias(f"total_{c}") for c in sums],
        *[F.lead(f"first_{c}").over(whole).alias(f"first_{c}") for c in ahead])
    return rows.join(totals, group).select(
        *df.columns,
        *[(F.coalesce(F.sum(c).over(earlier(local)), F.lit(0)) + F.col(f"total_{c}")).alias(f"before_{c}") for c in sums],
        *[F.when(F.lead(F.lit(True)).over(local), F.lead(c).over(local)).otherwise(F.col(f"first_{c}")).alias(f"next_{c}")
          for c in ahead])
