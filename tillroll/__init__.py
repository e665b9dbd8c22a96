"""tillroll: a Spark-native retail warehouse.

Raw article, customer and purchase-line files are cleaned into staging tables,
profiled for data quality, built into a star schema (two deduplicated
dimensions and a purchase-line fact trimmed to whole calendar months) and
rolled up into monthly sales marts with exact decimal arithmetic.

Layout:

* ``tillroll.functions``  - Column expressions (text cleaning, number and date
  parsing, rounding, report formatting).
* ``tillroll.operators``  - generic DataFrame -> DataFrame building blocks
  (source positions, first-row-per-key, null profiles, constraint checks).
* ``tillroll.sources``    - readers and writers (raw tables, CSV, Parquet
  exports, ledgers, reports, JDBC).
* ``tillroll.plans``      - the retail pipeline composed from the above.
* ``tillroll.streaming``  - incremental ingest with Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
