"""tablelens: turn messy uploaded tables into answers, on Spark.

The library is a set of plain functions that take and return Spark
DataFrames.  They cover the whole life of an uploaded sales table:
routing and reading uploads (``sources``), cleaning and profiling
(``operators``), calendar trends, rankings and linear forecasts
(``operators``), table-level jobs that tie these together
(``plans``) and continuous ingestion (``streaming``).  Column-level
building blocks live in ``functions``.
"""

__version__ = "0.1.0"
