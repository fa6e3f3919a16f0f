"""Readers and writers.

* ``tables``        - typed Parquet tables, one ``<table>.parquet`` per source.
* ``csv_snapshots`` - header CSV snapshot folders with a lossless round trip.
* ``jdbc``          - partitioned, parallel reads from a relational database.
* ``warehouse``     - catalog tables replaced in one step.
"""

from lendwise.sources.tables import read_sources, read_table

__all__ = ["read_table", "read_sources"]
