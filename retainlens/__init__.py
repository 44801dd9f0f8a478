"""retainlens: churn analytics for a B2B subscription business, written for Spark.

The package turns subscriber and account tables into model features, trains and
evaluates a boosted-tree churn classifier, scores every account with a
probability, a risk tier and its top explanatory drivers, tracks tier changes,
routes at-risk accounts into interventions, tasks, cases and outbox messages,
and rolls the outcomes up into weekly reports.

Layout:

* ``functions``  column expressions shared by every operator (rounding, keyed
  hashes, UTC weeks, driver JSON, HTML escaping).
* ``sources``    table readers and writers (Parquet, CSV, JSON payloads).
* ``operators``  DataFrame -> DataFrame building blocks, one per business rule.
* ``plans``      jobs that read a folder of tables and run operators end to end.
* ``streaming``  Structured Streaming forms of the scoring and alerting loops.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value.

    Python code that runs inside tasks (the tree ensemble's Arrow batches and
    the per-account stream state) then reaches every executor with the task,
    so executors need only PySpark, NumPy and pandas installed, not this
    package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
