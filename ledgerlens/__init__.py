"""Trading-ledger analytics on Spark.

The package turns a trader's stored ledger, order book and landed feed replies
into reports: recent-lot period costing, lifetime item positions, open-order
exposure, day/week/month series, and the loads that keep the stored tables
current (first-write-wins trades, upserted orders with a change log).

Every public function takes and returns DataFrames; nothing is collected to
the driver.  Sub-packages:

* ``sources``    -- table reads with declared schemas, feed and catalog parsing,
                    the append-only table store.
* ``functions``  -- column helpers: exact decimal rounding, number formatting,
                    code labels, calendar periods.
* ``operators``  -- the relational building blocks (costing, positions, merge,
                    quality checks, listings).
* ``plans``      -- named jobs of (spark, data_dir) that read the tables and
                    compose operators into finished reports and loads.
* ``streaming``  -- Structured Streaming versions of the loads and totals.
"""

__all__ = ["session", "schemas"]
