"""Spark ETL that loads a bank's raw feed and marketing tables into a validated warehouse.

Each layer builds on the ones listed before it:

- ``functions``: column expressions that parse dirty text into dates, times and monetary amounts.
- ``sources``: CSV feeds, relational databases and published Parquet tables.
- ``operators``: table-agnostic DataFrame transformations that tolerate key skew.
- ``model``: the five warehouse tables and their source-to-target mappings.
- ``plans`` and ``streaming``: the batch and streaming jobs.
"""

__version__ = "0.1.0"
