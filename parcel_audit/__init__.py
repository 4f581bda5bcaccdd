"""Parcel-carrier invoice audit on Spark.

Finds parcel labels that were billed but never shipped so the charge can be
disputed, and reports on the invoices behind them. Every job is a plain
DataFrame-to-DataFrame function that Catalyst can optimise end to end:

* ``functions``  - column expressions: mixed-format dates, amounts, text, tracking JSON
* ``operators``  - filters, classifiers, joins and reports over DataFrames
* ``sources``    - table scans, incremental reads and the sinks that write results
* ``streaming``  - Structured Streaming ingest and state merges
* ``plans``      - composed jobs (the dispute worklist, the scheduled run) and the
  named queries that run them over a folder of tables
"""

__version__ = "0.1.0"
