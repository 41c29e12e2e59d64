"""marketlake: marketplace analytics as composable Spark DataFrame jobs.

The package turns the raw tables of a food-delivery marketplace (orders, order
lines, diners, restaurants, app events, delivery passes, catering orders and
landed JSON feeds) into derived business tables and answers finance, sales,
marketing and operations questions.

Layout:

- ``sources``: reading tables, CSV and Parquet import/export, JSON feed flattening.
- ``functions``: column expressions shared by many jobs (calendar, money,
  repeatable hash draws, distances).
- ``operators``: ``DataFrame -> DataFrame`` building blocks, grouped by subject.
- ``streaming``: Structured Streaming jobs for the app event stream and the
  order record feed.
- ``plans``: ready-to-run jobs of ``(spark, data_dir)`` that read the tables of a
  data folder and compose operators.
"""

__version__ = "0.1.0"
