"""Numbers all rows of a table in order, without one task that holds them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stages import staged


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place in ``order``, from 1, in the new column ``name``.

    Rows are split into ranges, and each is numbered on its own after the rows
    of all ranges before it.
    """
    part = f"{name}_range"
    split = staged(rows.repartitionByRange(*order).withColumn(part, F.spark_partition_id()))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = split.groupBy(part).count().select(part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(name))
    place = F.col(name) + F.row_number().over(Window.partitionBy(part).orderBy(*order))
    # One row per range.
    return split.join(F.broadcast(starts), part).withColumn(name, place).drop(part)
