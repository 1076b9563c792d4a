"""As-of lookup without a range join.

Spark has no as-of join.  A range join (``data.key < probe.key`` on top of an
equi-key) compares every probe with every data row of its group, which is
quadratic for a busy item.  Instead the probes and the data rows are unioned,
sorted once per group by the lookup key, and each probe takes the last data
row before it with ``last(..., ignorenulls=True)`` over a running frame.  The
cost is one sort of (data + probes) per group, so the group key must be chosen
so that its rows are bounded (an item's calendar days, or an item-day's
seconds), never an item's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_below(data: DataFrame, probes: DataFrame, *, by: Sequence[str],
               data_key: Column, probe_key: Column, carry: Sequence[str],
               data_tiebreak: Sequence[Column] = (), strict: bool = True,
               prefix: str = "") -> DataFrame:
    """For each probe row, the ``carry`` columns of the last data row (in
    ``data_key`` order, ties broken by ``data_tiebreak``) whose key is below the
    probe's key (``<`` when ``strict``, else ``<=``) within the same ``by`` group.

    Returns every probe column plus ``prefix + c`` for each carried column;
    they are null when no data row qualifies.
    """
    by = list(by)
    carry = list(carry)
    tb_names = [f"_tb{i}" for i in range(len(data_tiebreak))]
    probe_cols = [c for c in probes.columns if c not in by]
    payload_d = F.struct(*[F.col(c).alias(c) for c in carry])
    d = data.select(*[F.col(c) for c in by], data_key.alias("_k"), F.lit(1).alias("_kind"),
                    *[t.alias(n) for t, n in zip(data_tiebreak, tb_names)],
                    payload_d.alias("_carry"))
    # Probes sort before data rows with an equal key when strict, after when not.
    kind = 0 if strict else 2
    p = probes.select(*[F.col(c) for c in by], probe_key.alias("_k"), F.lit(kind).alias("_kind"),
                      F.struct(*[F.col(c).alias(c) for c in probe_cols]).alias("_probe"))
    u = d.unionByName(p, allowMissingColumns=True)
    w = (Window.partitionBy(*by).orderBy(F.col("_k").asc_nulls_first(), "_kind", *tb_names)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = u.withColumn("_hit", F.last("_carry", ignorenulls=True).over(w))
    out = u.where(F.col("_probe").isNotNull())
    return out.select(*by, *[F.col("_probe")[c].alias(c) for c in probe_cols],
                      *[F.col("_hit")[c].alias(prefix + c) for c in carry])
