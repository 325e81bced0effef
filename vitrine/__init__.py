"""vitrine: retail and business analytics as Spark DataFrame jobs.

The package is organised by what a data team runs:

* ``sources``   -- typed readers for the raw tables and the catalog/file writers
* ``functions`` -- column expressions shared by many jobs (money, dates, text)
* ``operators`` -- DataFrame-in, DataFrame-out transformations (cleaning,
  abandoned-cart reports, league tables, commissions, staff hierarchy, ...)
* ``plans``     -- end-to-end jobs taking ``(spark, base_dir)``: they read the
  raw tables under ``base_dir``, run the operators and, where the job
  publishes something, write tables or files
* ``streaming`` -- Structured Streaming versions of the incremental jobs

Operators never collect data rows to the driver and never create sessions.
"""

__version__ = "0.1.0"
