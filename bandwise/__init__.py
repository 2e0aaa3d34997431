"""bandwise: price-band forecasting and profiling on product-by-day tables, built on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions and small estimators:

* ``sources``   – fixed table schemas, the curated history (ingest), CSV input and output.
* ``functions`` – column expressions: interval geometry, repair, calibration, IoU,
  calendar cycles and weather terms.
* ``operators`` – relational and statistical operators: cleaning, exact and approximate
  quantiles, product and category statistics, set operations, ranking, encoders and models.
* ``plans``     – composite jobs: training and serving features, calibration backtests,
  forecasts, submission grading and the wide analysis table.
* ``streaming`` – Structured Streaming jobs over the band feed and the submissions.
"""

__version__ = "0.1.0"


def _ship_code_by_value() -> None:
    """Pickle the package's functions by value so Python workers need not import it.

    The driver may load the package from a folder the executors cannot see; UDFs and
    grouped-map functions defined here then still run.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()
