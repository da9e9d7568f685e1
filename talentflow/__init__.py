"""Workforce analytics on Apache Spark.

The package turns an HR warehouse (employees, bonus and training feeds,
assignment history and five organisation tables) into compensation,
performance, job-mobility, retention and data-quality results.  Every
analysis is a function from DataFrames to a DataFrame built from Spark's
own operators, so Catalyst and adaptive execution plan it for the
cluster it runs on.

Subpackages:

* ``functions``  column rules shared by the analyses (dates, pay, ratings)
* ``operators``  the analyses themselves
* ``sources``    Parquet, CSV and JDBC readers, the JDBC sink, schemas
* ``plans``      the end-to-end batch jobs and table-bound query runners
* ``streaming``  incremental ingestion of the bonus and training feeds
"""

__version__ = "0.1.0"
