"""chainsentry: blockchain wallet monitoring as Spark DataFrame jobs.

The library turns recorded block-explorer responses into a typed fact table of
wallet transactions, merges overlapping polls without duplicates, and computes
wallet metrics, threshold-rule alerts, anomaly flags, dashboard result sets and
health checks over that table.  Every computation is a function from DataFrames
to a DataFrame; reads and writes happen only at the edges (``sources``).

Packages:

* ``functions``  - column expressions (time windows, JSON value tests, number text)
* ``sources``    - explorer responses, raw/structured archives, tables, exports
* ``operators``  - normalisation, merge, metrics, rules, anomalies, reports, run logs
* ``plans``      - end-to-end jobs (polling cycle, rule cycle, backfills, dashboards)
* ``streaming``  - Structured Streaming ingest and per-batch refreshes
"""

__version__ = "0.1.0"
