"""Spatio-temporal taxi demand analytics and forecasting on Apache Spark.

The package turns timestamped, geolocated pickup records into hourly counts per
grid zone, derives demand profiles and lag features, trains and evaluates
tree-ensemble forecasters with MLlib, and scores both tables and watermarked
event streams.  Every transformation is a ``DataFrame -> DataFrame`` function so
that Catalyst plans the whole pipeline; only models and constant-size summaries
ever reach the Spark driver.

Layout:

* ``functions``  column expressions (time parsing, grid binning, distance, money)
* ``sources``    table, CSV and topic readers and writers
* ``operators``  validation, grid, demand, features, splits, scoring, models
* ``streaming``  Structured Streaming queries over pickup events
* ``plans``      end-to-end queries of the form ``(spark, data_dir) -> DataFrame``
* ``jobs``       command-line entry points
"""

__version__ = "0.1.0"
