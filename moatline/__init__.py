"""moatline: company-fundamentals screening and valuation on Spark.

The package turns scraped index member pages, universe ticker files and raw
responses from a fundamentals web API into typed bronze tables, cleaned silver
fundamentals and gold valuation, ranking and watchlist tables.  Every operator
is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
whole markets are processed at once and Catalyst plans the work.

Sub-packages:

* ``functions``  column expressions (ticker normalisation, JSON body access,
  HTML cell text, secret redaction, discounted-cash-flow arithmetic)
* ``sources``    readers and writers (Parquet tables, CSV, JDBC, HTTP fetch)
* ``operators``  table-to-table transforms (landing, cleaning, valuation, ...)
* ``plans``      whole jobs and the ``(spark, data_dir)`` query entry points
* ``streaming``  Structured Streaming jobs over the response feed
"""

__version__ = "0.1.0"
