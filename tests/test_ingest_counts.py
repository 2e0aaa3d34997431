"""Counts of a curation run and cohorts without rows, on rows worked out by hand."""

import datetime as dt

from bandwise.plans.history_jobs import describe_cohorts
from bandwise.sources.ingest import ingest
from bandwise.sources.tables import PRICE_HISTORY_SCHEMA, PRICE_SCORING_SCHEMA


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def _feed(spark):
    day, late = dt.date(2024, 3, 1), dt.datetime(2024, 3, 2)
    record = {"product_id": "1", "dt": day, "price_p05": 1.0, "price_p95": 2.0, "n_stores": 3.0, "ingested_at": late}
    rows = [record, record, record | {"price_p95": 3.0}, record | {"price_p05": None}, record | {"product_id": "2"}, record | {"dt": None}]
    return spark.createDataFrame([_row(PRICE_HISTORY_SCHEMA, **r) for r in rows], PRICE_HISTORY_SCHEMA)


def test_counts_and_quarantine(spark):
    result = ingest(_feed(spark))
    counts = {r["measure"]: r["records"] for r in result.counts.collect()}
    assert counts == {"read": 6, "usable": 4, "quarantined": 2, "kept": 2, "superseded": 2}
    assert result.quarantined.count() == 2
    assert {r["product_id"]: r["price_p95"] for r in result.current.collect()} == {"1": 3.0, "2": 2.0}


def test_cohort_without_rows_is_listed(spark, tmp_path):
    _feed(spark).write.parquet(f"{tmp_path}/price_history.parquet")
    scoring = [_row(PRICE_SCORING_SCHEMA, row_id=1, product_id="1", n_stores=2.0)]
    spark.createDataFrame(scoring, PRICE_SCORING_SCHEMA).write.parquet(f"{tmp_path}/price_scoring.parquet")
    got = {r["cohort"]: (r["count"], r["mean"]) for r in describe_cohorts(spark, str(tmp_path)).collect()}
    assert got == {"history": (2, 3.0), "new_products": (0, None)}
