"""salesframe: retail sales and subscriber-churn analytics on Spark.

The library is a set of DataFrame -> DataFrame functions grouped by layer:

* ``sources``   readers and writers (Parquet, CSV, workbooks, JDBC, versioned tables)
* ``functions`` column expressions (text parsing, dates, money)
* ``operators`` reusable relational building blocks (ordering, integrity checks,
  profiling aggregates, classifier features and metrics)
* ``plans``     the reports and jobs composed from those blocks
* ``streaming`` Structured Streaming versions of the invoice jobs
"""

from salesframe.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
