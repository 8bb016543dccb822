"""orderflow: ingest, validate, mask, clean and aggregate retail order data on Spark.

The library is made of plain DataFrame and Column functions:

* ``orderflow.functions``  Column expressions (text trimming, strict number and date
  parsing, JSON and base64 decoding, email masking, keyed hashing).
* ``orderflow.operators``  DataFrame -> DataFrame transformations (cleaning, revenue,
  data quality, privacy, order events, safe transactions, landed CSV files).
* ``orderflow.sources``    readers for the raw feeds, in batch and as streams.
* ``orderflow.plans``      batch jobs that store layered tables (daily ELT, merges,
  incremental refresh, retention).
* ``orderflow.streaming``  restartable Structured Streaming jobs built on the same
  operators.
"""

__version__ = "0.1.0"
