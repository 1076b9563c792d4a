"""Row positions inside large groups without sorting a whole group in one task.

``row_number()`` over ``Window.partitionBy(group)`` sends every row of a group
to one task, and one item holds a large share of the ledger.  Here a row's
position is built from bounded pieces instead:

* rows per (group, day) are counted and their prefix taken over days
  (one row per calendar day of the group);
* rows per (group, second) are counted and their prefix taken within the day
  (at most 86,400 rows per window);
* only rows sharing one second are numbered directly, by id.

Rows with a null timestamp come after all dated rows of their group, ordered
by id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def position_in_group(df: DataFrame, group: Sequence[str], ts: str, id_col: str,
                      out: str = "position") -> DataFrame:
    """Add ``out``: 1-based position of each row in its group by (ts asc nulls last, id asc)."""
    group = list(group)
    dated = df.where(F.col(ts).isNotNull()).withColumn("_day", F.to_date(F.col(ts)))
    undated = df.where(F.col(ts).isNull())

    secs = dated.groupBy(*group, "_day", F.col(ts).alias("_ts")).agg(F.count(F.lit(1)).alias("_n"))
    days = secs.groupBy(*group, "_day").agg(F.sum("_n").alias("_dn"))
    wd = Window.partitionBy(*group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_doff", F.coalesce(F.sum("_dn").over(wd), F.lit(0)))
    ws = Window.partitionBy(*group, "_day").orderBy("_ts").rowsBetween(Window.unboundedPreceding, -1)
    secs = secs.withColumn("_soff", F.coalesce(F.sum("_n").over(ws), F.lit(0)))
    offs = secs.join(days.select(*group, "_day", "_doff"), [*group, "_day"]).select(
        *group, "_ts", (F.col("_doff") + F.col("_soff")).alias("_off"))

    wr = Window.partitionBy(*group, ts).orderBy(id_col)
    dated = (dated.drop("_day").withColumn("_rn", F.row_number().over(wr))
             .join(offs.withColumnRenamed("_ts", ts), [*group, ts])
             .withColumn(out, (F.col("_off") + F.col("_rn")).cast("int"))
             .drop("_rn", "_off"))

    totals = days.groupBy(*group).agg(F.sum("_dn").alias("_tot"))
    undated = (rank_in_group(undated, group, [id_col], "_urank")
               .join(totals, group, "left")
               .withColumn(out, (F.coalesce(F.col("_tot"), F.lit(0)) + F.col("_urank")).cast("int"))
               .drop("_urank", "_tot"))
    cols = [c for c in df.columns] + [out]
    return dated.select(*cols).unionByName(undated.select(*cols))


def _range_split(df: DataFrame, keys: list, partitions: int | None, written: bool = False) -> DataFrame:
    """Range-partition ``df`` by ``keys`` and record each row's partition id.

    Without an explicit count the shuffle uses the session's partition count
    and adaptive execution may merge adjacent small ranges; merged partitions
    keep their range order, so partition ids still follow the keys.

    The ranges are found from a sample, for which Spark computes ``df`` once
    more.  So it is written first, unless it is ``written`` already.
    """
    df = df if written else materialize(df)
    split = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return split.withColumn("_pid", F.spark_partition_id())


def running_max_before(df: DataFrame, group: Sequence[str], order: str, value: str, out: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` over earlier rows of the group in ``order``
    (null for a group's first row), without sorting a whole group in one task.

    A distributed prefix scan: rows are range-partitioned by (group, order), so
    a large group spans several partitions, and the partition id is written
    with the rows so every later step sees the same split.  Each (partition,
    group) contributes its maximum; a window over those few rows per group
    carries the maxima of earlier partitions forward, and a window inside each
    (partition, group) finishes the scan.
    """
    group = list(group)
    split = materialize(_range_split(df, [F.col(c) for c in group] + [F.col(order)], partitions))
    part_max = split.groupBy(*group, "_pid").agg(F.max(value).alias("_pmax"))
    wp = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = part_max.select(*group, "_pid", F.max("_pmax").over(wp).alias("_carry"))
    wr = Window.partitionBy(*group, "_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = split.withColumn("_local", F.max(value).over(wr))
    joined = local.join(carry, [*group, "_pid"], "left")
    best = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(out, best).drop("_pid", "_local", "_carry")


def previous_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str,
                      partitions: int | None = None, written: bool = False) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the group in ``order`` (null for
    the first row), as ``lag`` would, without sorting a whole group in one task.

    ``value`` must be non-null (wrap nullable columns in a struct).  Rows are
    range-partitioned by (group, order) with the partition id written down; the
    lag runs inside each (partition, group).  Only a partition's first group can
    have begun before it, so its first row takes the last value of the partition
    before from a small table of one row per partition.  Set ``written`` when
    ``df`` is read from files, so that it isn't written once more.
    """
    group, order = list(group), list(order)
    split = materialize(_range_split(df, [F.col(c) for c in group + order], partitions, written))
    w = Window.partitionBy(*group, "_pid").orderBy(*order)
    local = (split.withColumn("_lag", F.lag(value).over(w))
             .withColumn("_first", F.row_number().over(w) == 1))
    keys = F.struct(*group)
    ends = materialize(split.groupBy("_pid").agg(
        F.min(keys).alias("_begins"), F.max_by(F.struct(keys.alias("group"), F.col(value).alias("value")),
                                               F.struct(*group, *order)).alias("_end")))
    # One row per partition.
    before = F.lag("_end").over(Window.orderBy("_pid"))
    carry = ends.select("_pid", "_begins", before.alias("_before")).where(F.col("_before")["group"] == F.col("_begins"))
    carry = carry.select("_pid", *[F.col("_begins")[c].alias(c) for c in group], F.col("_before")["value"].alias("_carry"))
    joined = local.join(F.broadcast(carry), [*group, "_pid"], "left")
    return (joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_pid", "_lag", "_first", "_carry"))


def rank_in_group(df: DataFrame, group: Sequence[str], order: Sequence, out: str = "rank",
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1-based row number of each row in its group by ``order``
    (columns or sort expressions that make a total order), like
    ``row_number()`` over a window, without one task holding a whole group.

    Rows are range-partitioned by (group, order) with the partition id written
    down; each row is numbered inside its (partition, group), and the row
    counts of the group's earlier partitions, from a table of one row per
    (partition, group), are added.  With no ``group`` this is a global rank.
    """
    group = list(group)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = [F.col(c) for c in group] + order
    split = materialize(_range_split(df, keys, partitions))
    counts = split.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    wp = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_pid", F.coalesce(F.sum("_n").over(wp), F.lit(0)).alias("_off"))
    wl = Window.partitionBy(*group, "_pid").orderBy(*order)
    local = split.withColumn("_rn", F.row_number().over(wl))
    joined = local.join(F.broadcast(offsets) if not group else offsets, [*group, "_pid"])
    return joined.withColumn(out, (F.col("_off") + F.col("_rn")).cast("int")).drop("_pid", "_rn", "_off")
