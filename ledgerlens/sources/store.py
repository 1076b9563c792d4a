"""Append-only table store for loads.

Plain Parquet has no MERGE, so the store never updates a file.  Each table is a
folder of ``batch=<n>`` sub-folders; a load writes (overwrites) only its own
batch folder and reads earlier batches with ``batch < n``.  Re-running or
replaying batch ``n`` therefore rewrites the same folder and compares with the
same earlier state: loads are idempotent.  Current state is derived on read
(first write per trade id, latest after-image per order), so the stored
tables cannot disagree with each other.

Many small batches make reads slow.  :meth:`TableStore.merge` copies all batches
of finished loads into one folder per table, sorted by id, with the batch number
of each row.  Reads take the newest merged folder that was written to its end and
only the batches after it, so a merge that stops halfway changes nothing.  The
merged batches' own folders aren't read any more.

The store assumes one writer per root.  The given stored tables (ledger and
order book) stay read-only inputs; the store holds what loads add.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas
from ledgerlens.session import list_subfolders, path_exists
from ledgerlens.sources.feeds import ROW_TYPE

_EXTRA_ARRIVAL = [T.StructField("observed_at", T.TimestampNTZType()),
                  T.StructField("response_id", T.LongType()), T.StructField("pos", T.IntegerType())]

_VIOLATION = [T.StructField("reason", T.StringType()), T.StructField("attribute", T.StringType()),
              T.StructField("raw_value", T.StringType())]

STORE_SCHEMAS = {
    # Which load wrote a batch number; streams name their micro-batches.
    "loads": T.StructType([T.StructField("load_id", T.StringType())]),
    # Loads that wrote all their tables.
    "finished_loads": T.StructType([T.StructField("load_id", T.StringType())]),
    # Trades appended to the ledger, with the arrival that gave their values.
    "ledger_additions": T.StructType(list(schemas.WALLET_TRANSACTIONS.fields) + _EXTRA_ARRIVAL),
    # What a batch changes in the units, value and number of an item's purchases on a day.
    "lot_days": T.StructType([T.StructField("type_id", T.LongType()), T.StructField("day", T.DateType()),
                              T.StructField("du", T.LongType()), T.StructField("dv", T.DecimalType(38, 2)),
                              T.StructField("dc", T.LongType()), T.StructField("negatives", T.LongType())]),
    # Order after-images; ``rewrite`` marks a full re-statement of an order's log.
    "order_history": T.StructType(list(schemas.ORDER_HISTORY.fields)
                                  + [T.StructField("rewrite", T.BooleanType())]),
    # Orders that a batch saw, as they are after it, with the arrival of their last snapshot.
    "order_book": T.StructType(list(schemas.MARKET_ORDERS.fields) + _EXTRA_ARRIVAL),
    # Typed feed rows of accepted replies, good and bad; ``reason`` is null for
    # a good row.  Order rows are kept so late replies can be re-walked.
    "trade_rows": T.StructType(list(schemas.PARSED_TRADE.fields) + _VIOLATION),
    "order_rows": T.StructType(list(schemas.PARSED_ORDER.fields) + _VIOLATION),
    # Every landed reply of a batch with its refusal reason and parsed rows.
    "replies": T.StructType([T.StructField("response_id", T.LongType()),
                             T.StructField("character_id", T.LongType()),
                             T.StructField("feed", T.StringType()),
                             T.StructField("observed_at", T.TimestampNTZType()),
                             T.StructField("http_status", T.IntegerType()),
                             T.StructField("reason", T.StringType()),
                             T.StructField("rows", T.ArrayType(ROW_TYPE))]),
    "rejects": T.StructType([T.StructField("response_id", T.LongType()),
                             T.StructField("character_id", T.LongType()),
                             T.StructField("feed", T.StringType()),
                             T.StructField("observed_at", T.TimestampNTZType()),
                             T.StructField("reason", T.StringType())]),
    "row_violations": T.StructType([T.StructField("response_id", T.LongType()),
                                    T.StructField("pos", T.IntegerType()),
                                    T.StructField("feed", T.StringType()),
                                    T.StructField("reason", T.StringType()),
                                    T.StructField("attribute", T.StringType()),
                                    T.StructField("raw_value", T.StringType())]),
}

# The column by which a merged table is sorted, so that reads of an id range skip most of it.
SORTED_BY = {"loads": "load_id", "finished_loads": "load_id", "ledger_additions": "transaction_id", "trade_rows": "transaction_id", "lot_days": "type_id",
             "order_history": "order_id", "order_book": "order_id", "order_rows": "order_id", "replies": "response_id",
             "rejects": "response_id", "row_violations": "response_id"}


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that Spark knows to be empty when it plans, so joins with it cost nothing."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).where(F.lit(False))


def named_load(spark: SparkSession, load_id: str) -> DataFrame:
    """The one row that a load writes to ``loads`` and ``finished_loads``."""
    return spark.range(0, 1, 1, 1).select(F.lit(load_id).alias("load_id"))


class TableStore:
    """Batch-folder tables under ``root`` (a path on the shared file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, batch_id: int, df: DataFrame, schema: T.StructType | None = None) -> None:
        """Write ``df`` as batch ``batch_id`` of ``table``, replacing only that batch."""
        schema = schema or STORE_SCHEMAS[table]
        if batch_id <= self.merged_upto(table):
            raise ValueError(f"batch {batch_id} of {table} is merged and can't be written again")
        cols = [f.name for f in schema.fields]
        (df.select(*cols).write.mode("overwrite")
         .parquet(f"{self.path(table)}/batch={int(batch_id)}"))

    def claim_batch(self, load_id: str) -> int:
        """The batch number of a load: its own if it ran before, else the next free one.

        The claim is written first, so a retry under the same id rewrites what
        the failed attempt wrote, and no two loads share a number.
        """
        own = self.read("loads", with_batch=True).where(F.col("load_id") == load_id).select("batch").first()
        if own:
            return own["batch"]
        number = 1 + max([self.merged_upto("loads"), *self._batches("loads")])
        self.write("loads", number, named_load(self.spark, load_id))
        return number

    def _batches(self, table: str) -> list[int]:
        """Numbers of the batch folders of ``table``."""
        return [int(n[6:]) for n in list_subfolders(self.spark, self.path(table)) if n.startswith("batch=")]

    def _merged(self, table: str) -> tuple[int, str | None]:
        """The last batch in the newest complete merged folder of ``table``, and that folder."""
        folder = f"{self.root}/merged/{table}"
        found = sorted(((int(n.split("-")[1]), n) for n in list_subfolders(self.spark, folder)), reverse=True)
        for last, name in found:
            if path_exists(self.spark, f"{folder}/{name}/_SUCCESS"):
                return last, f"{folder}/{name}"
        return -1, None

    def merged_upto(self, table: str) -> int:
        """The last merged batch of ``table``, or -1."""
        return self._merged(table)[0]

    def written_once(self, name: str, build: Callable[[], DataFrame], partitioned_by: tuple[str, ...] = ()) -> str:
        """The folder of table ``name``, derived from the given tables; built and written when first asked for."""
        folder = f"{self.root}/once/{name}"
        whole = [n for n in list_subfolders(self.spark, folder) if path_exists(self.spark, f"{folder}/{n}/_SUCCESS")]
        if not whole:
            whole = [uuid.uuid4().hex]
            build().write.partitionBy(*partitioned_by).parquet(f"{folder}/{whole[0]}")
        return f"{folder}/{whole[0]}"

    def is_finished(self, load_id: str) -> bool:
        return not self.read("finished_loads").where(F.col("load_id") == load_id).isEmpty()

    def merge(self) -> int:
        """Merge every table's batches up to the first unfinished load; returns the last merged batch."""
        open_loads = self.read("loads", with_batch=True).join(self.read("finished_loads"), "load_id", "left_anti")
        first_open = open_loads.agg(F.min("batch")).first()[0]
        last = max([self.merged_upto("loads"), *self._batches("loads")]) if first_open is None else first_open - 1
        for table, key in SORTED_BY.items():
            if self.merged_upto(table) < last and self.has_batches_before(table, last + 1):
                rows = self.read(table, before=last + 1, with_batch=True)
                (rows.repartitionByRange(key).sortWithinPartitions(key)
                 .write.parquet(f"{self.root}/merged/{table}/upto-{last}-{uuid.uuid4().hex}"))
        return last

    def has_batches_before(self, table: str, batch_id: int) -> bool:
        """True when ``table`` holds a batch numbered below ``batch_id``."""
        return 0 <= self.merged_upto(table) or any(n < batch_id for n in self._batches(table))

    def read(self, table: str, before: int | None = None, schema: T.StructType | None = None,
             with_batch: bool = False) -> DataFrame:
        """All batches of ``table`` (those below ``before`` when given)."""
        schema = schema or STORE_SCHEMAS[table]
        full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
        last, merged = self._merged(table)
        folders = [f"{self.path(table)}/batch={n}" for n in self._batches(table)
                   if n > last and (before is None or n < before)]
        parts = [self.spark.read.schema(full).parquet(merged)] if merged else []
        if folders:
            parts.append(self.spark.read.schema(full).option("basePath", self.path(table)).parquet(*folders))
        df = reduce(DataFrame.unionByName, parts) if parts else _no_rows(self.spark, full)
        if before is not None:
            df = df.where(F.col("batch") < before)
        return df if with_batch else df.drop("batch")
