"""Streaming jobs, fed in several deliveries with a restart in between, equal the batch results."""

import tempfile

import pytest
from pyspark.sql import functions as F

from bandwise.plans import grading, history_jobs
from bandwise.sources.tables import SCHEMAS
from bandwise.streaming import delivery, leaderboard, upsert
from bandwise.streaming.common import committed_parts

from .compare import assert_frames_match, duck, spark_frame
from .conftest import data_dir


def _deliver(spark, base, table, order_col, folder, part):
    """Write one half of a table (by its order column) as new files in ``folder``."""
    df = spark.read.parquet(f"{base}/{table}.parquet")
    cut = df.agg(F.expr(f"percentile_approx(unix_micros(CAST({order_col} AS TIMESTAMP)), 0.5)").alias("m")).first()["m"]
    key = F.expr(f"unix_micros(CAST({order_col} AS TIMESTAMP))")
    half = df.where(key <= cut) if part == 0 else df.where(key > cut)
    half.repartition(3).write.mode("append").parquet(folder)


def test_delivery_monitor_restart(spark):
    base = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="run-")
    feed, state = f"{work}/feed", f"{work}/state"
    _deliver(spark, base, "price_history", "ingested_at", feed, 0)
    delivery.start_delivery_monitor(spark, feed, state)
    _deliver(spark, base, "price_history", "ingested_at", feed, 1)
    delivery.start_delivery_monitor(spark, feed, state)
    delivery.start_delivery_monitor(spark, feed, state)
    got = spark_frame(delivery.read_delivery_monitor(spark, state))
    assert_frames_match(got, duck(delivery.DELIVERY_MONITOR_SQL, base))


def test_history_upsert_restart(spark):
    base = data_dir("odd")
    work = tempfile.mkdtemp(prefix="run-")
    feed, state = f"{work}/feed", f"{work}/state"
    _deliver(spark, base, "price_history", "ingested_at", feed, 0)
    upsert.start_history_upsert(spark, feed, state, compact_every=2)
    _deliver(spark, base, "price_history", "ingested_at", feed, 1)
    upsert.start_history_upsert(spark, feed, state, compact_every=2)
    got = spark_frame(upsert.read_current_history(spark, state))
    assert_frames_match(got, duck(history_jobs.INGEST_HISTORY_SQL, base))


def test_leaderboard_restart(spark):
    base = data_dir("odd")
    work = tempfile.mkdtemp(prefix="run-")
    feed, state = f"{work}/feed", f"{work}/state"
    _deliver(spark, base, "band_submissions", "submitted_at", feed, 0)
    leaderboard.start_leaderboard(spark, feed, base, state)
    _deliver(spark, base, "band_submissions", "submitted_at", feed, 1)
    leaderboard.start_leaderboard(spark, feed, base, state)
    got = spark_frame(leaderboard.read_leaderboard(spark, state))
    assert_frames_match(got, duck(grading.TEAM_LEADERBOARD_SQL, base))


def test_no_board_shows_part_of_a_submission(spark):
    """A submission delivered in two runs is absent until a later one has arrived, then graded in full."""
    base = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-")
    feed, state = f"{work}/feed", f"{work}/state"
    subs = spark.read.parquet(f"{base}/band_submissions.parquet")
    first, second, third = [r.submission_id for r in subs.groupBy("submission_id").agg(F.min("submitted_at").alias("t")).orderBy("t").take(3)]
    half = F.col("row_id") % 2 == 0
    runs = [(F.col("submission_id") == first) | (F.col("submission_id") == second) & half, (F.col("submission_id") == second) & ~half, F.col("submission_id") == third]
    graded = []
    for rows in runs:
        subs.where(rows).coalesce(1).write.mode("append").parquet(feed)
        leaderboard.start_leaderboard(spark, feed, base, state, ended=False)
        parts = leaderboard.committed_parts(spark, f"{state}/scores")
        graded.append({r.submission_id: r.iou for r in spark.read.parquet(parts[-1]).collect()})
    scoring, truth = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("price_scoring", "scoring_truth"))
    want = {r.submission_id: r.iou for r in grading.score_submissions(subs.where(F.col("submission_id").isin(first, second)), scoring, truth).collect()}
    assert [set(g) for g in graded] == [{first}, {first}, {first, second}]
    assert graded[-1] == pytest.approx(want)
    leaderboard.start_leaderboard(spark, feed, base, state)
    assert leaderboard.read_leaderboard(spark, state).agg(F.sum("submissions")).first()[0] == 3


def test_many_batches_with_restart(spark):
    """Batch 10 comes after batch 9, not after batch 1, in both kinds of state."""
    base = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-")
    for part in (0, 1):
        for table in ("band_submissions", "price_history"):
            rows = spark.read.parquet(f"{base}/{table}.parquet")
            half = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == part)
            half.repartition(7).write.mode("append").parquet(f"{work}/{table}")
        leaderboard.start_leaderboard(spark, f"{work}/band_submissions", base, f"{work}/board")
        upsert.start_history_upsert(spark, f"{work}/price_history", f"{work}/history", compact_every=3)
    assert_frames_match(spark_frame(leaderboard.read_leaderboard(spark, f"{work}/board")), duck(grading.TEAM_LEADERBOARD_SQL, base))
    assert_frames_match(spark_frame(upsert.read_current_history(spark, f"{work}/history")), duck(history_jobs.INGEST_HISTORY_SQL, base))


def test_registered_streams_match_batch(spark):
    base = data_dir("sf0.001")
    assert_frames_match(spark_frame(delivery.delivery_monitor(spark, base)), duck(delivery.DELIVERY_MONITOR_SQL, base))
    assert_frames_match(spark_frame(upsert.history_stream_upsert(spark, base)), duck(history_jobs.INGEST_HISTORY_SQL, base))
    assert_frames_match(spark_frame(leaderboard.leaderboard_stream(spark, base)), duck(grading.TEAM_LEADERBOARD_SQL, base))


def _small_files(spark, table, rows, **columns):
    """A folder with ``table`` in eight files, other columns null."""
    base = tempfile.mkdtemp(prefix="run-")
    fields = SCHEMAS[table].fields
    df = spark.range(rows).select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
    df.repartition(8).write.parquet(f"{base}/{table}.parquet")
    return base


def test_small_feed_files_share_a_batch(spark):
    day = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 5).cast("int"))
    base = _small_files(spark, "price_history", 80, product_id=F.col("id") % 10, dt=day, price_p05=F.lit(1), price_p95=F.lit(2), ingested_at=day)
    state = tempfile.mkdtemp(prefix="run-")
    got = delivery.delivery_monitor(spark, base, f"{state}/monitor")
    assert {(r.records, r.products, r.late) for r in got.collect()} == {(16, 2, 0)} and got.count() == 5
    assert len(committed_parts(spark, f"{state}/monitor/counts")) == 1
    assert upsert.history_stream_upsert(spark, base, f"{state}/history").count() == 10
    assert len(committed_parts(spark, f"{state}/history/deltas")) == 1


def test_small_submission_files_share_a_batch(spark):
    base = _small_files(spark, "band_submissions", 80, submission_id=F.col("id") % 4, round_id=F.lit(1), team=F.col("id") % 2, submitted_at=F.lit("2024-01-01"), row_id=F.col("id"))
    for table in ("price_scoring", "scoring_truth"):
        spark.createDataFrame([], SCHEMAS[table]).write.parquet(f"{base}/{table}.parquet")
    state = tempfile.mkdtemp(prefix="run-")
    assert {r.submissions for r in leaderboard.leaderboard_stream(spark, base, state).collect()} == {2}
    assert len(committed_parts(spark, f"{state}/rows")) == 1


def test_snapshots_double_their_distance(spark):
    base = _small_files(spark, "price_history", 80, product_id=F.col("id"), dt=F.lit("2024-01-01"), price_p05=F.lit(1), price_p95=F.lit(2))
    state = tempfile.mkdtemp(prefix="run-")
    upsert.start_history_upsert(spark, f"{base}/price_history[.]parquet", state, compact_every=1)
    snapshots = [int(p.rsplit("=", 1)[1]) + 1 for p in committed_parts(spark, f"{state}/snapshots")]
    assert snapshots == [1, 2, 4, 8] and upsert.read_current_history(spark, state).count() == 80
