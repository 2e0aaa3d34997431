"""CSV sources and sinks: exact round trips, binding by name, and the submission format."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bandwise.sources.csv_io import csv_scan, read_submission, write_submission, write_table_csv
from bandwise.sources.tables import PRICE_HISTORY_SCHEMA, SchemaError, read_table

from .conftest import data_dir


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="csv-")


def test_submission_round_trip_is_exact(spark):
    # Made-up bands, including a null bound and values that need full double precision.
    rows = [(3, 1.5, 2.25), (1, 0.1 + 0.2, 1e-7), (2, None, 4.0), (10, 123456.789012345, 123456.789012346)]
    pred = spark.createDataFrame(rows, "row_id long, price_p05 double, price_p95 double")
    path = write_submission(pred.select("price_p95", "row_id", "price_p05"), os.path.join(_scratch(), "sub"))
    back = read_submission(spark, path).toPandas()
    want = pd.DataFrame(rows, columns=["row_id", "price_p05", "price_p95"])
    pd.testing.assert_frame_equal(back.sort_values("row_id").reset_index(drop=True),
                                  want.sort_values("row_id").reset_index(drop=True), check_dtype=False)
    files = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    first = open(os.path.join(path, files[0])).readline().strip()
    assert first == "row_id,price_p05,price_p95"


def test_single_file_submission_is_sorted(spark):
    pred = spark.range(50).select(F.col("id").alias("row_id"), F.lit(1.0).alias("price_p05"), F.lit(2.0).alias("price_p95"))
    path = write_submission(pred.repartition(5), os.path.join(_scratch(), "sub"), single_file=True)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    ids = pd.read_csv(os.path.join(path, files[0])).row_id.tolist()
    assert ids == list(range(50))


def test_history_csv_round_trip_binds_by_name(spark):
    hist = read_table(spark, data_dir("sf0.001"), "price_history")
    shuffled = hist.select(*reversed(hist.columns))
    path = write_table_csv(shuffled, os.path.join(_scratch(), "history"))
    back = csv_scan(spark, path, PRICE_HISTORY_SCHEMA)
    assert back.columns == hist.columns
    assert back.exceptAll(hist).count() == 0 and hist.exceptAll(back).count() == 0


def test_csv_scan_rejects_a_missing_column(spark):
    path = write_table_csv(spark.createDataFrame([(1, 2.0)], "row_id long, price_p05 double"), os.path.join(_scratch(), "bad"))
    with pytest.raises(SchemaError):
        read_submission(spark, path).collect()
