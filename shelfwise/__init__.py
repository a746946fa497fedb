"""shelfwise: stock and storage-location analytics on Apache Spark.

Reports over zones, cells, products, balances and the movement log; bulk and
streaming application of stock commands with guards and per-row rejection
reasons; and master-data upkeep (constraint checks, category migration,
keyword classification).  Every job is a DataFrame plan that Spark optimizes
and distributes.
"""

__version__ = "0.1.0"
