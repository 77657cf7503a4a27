"""tillroll: retail sales data jobs on Apache Spark.

Three flows share one set of DataFrame operators:

* sale transactions (CSV exports) -> monthly category aggregate -> warehouse marts
  and dashboard tiles;
* monthly sales grids published as whitespace-aligned text snapshots -> a curated,
  year/month partitioned series table -> cleaned, year-over-year and
  month-over-month views, plus revision and coverage audits;
* JSON monthly figures on a message topic -> validated rows appended to a
  partitioned dataset, with side outputs, upserts and running totals.

Operators are plain ``DataFrame -> DataFrame`` functions (``tillroll.operators``),
shared by batch jobs (``tillroll.plans``) and streaming jobs (``tillroll.streaming``).
"""

__version__ = "0.1.0"
