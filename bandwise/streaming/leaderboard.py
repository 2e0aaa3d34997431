"""Live team leaderboard as submissions arrive on a stream.

Rows arrive in hand-in order, so a submission is complete once a later one arrives or the
input ends; until then it waits and no board shows it. Each micro-batch's rows are stored under the
batch id, in buckets by submission. Submissions that have become complete are graded from their
stored rows, which reads their buckets only; rows arriving later for a graded submission regrade
it. The scores table, with one row per submission, is replaced with a new version, and
the leaderboard is computed from it. Scoring rows and truth are fixed lookups read as tables.

Outputs are written under the batch id and the latest completed version is read, so a
replayed batch rewrites its own version and a restart continues from the checkpoint
without counting a submission twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.plans.grading import score_submissions, submission_headers, team_leaderboard
from bandwise.sources.tables import BAND_SUBMISSIONS_SCHEMA, read_table
from bandwise.streaming.common import committed_parts, run_available, stream_glob, table_stream, write_batch_part

#: Submissions' rows are stored in so many folders, by a hash of their id.
BUCKETS = 64


def _latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    parts = committed_parts(spark, root)
    if before is not None:
        parts = [p for p in parts if int(p.rsplit("=", 1)[1]) < before]
    return spark.read.parquet(parts[-1]) if parts else None


def _stored_rows(spark: SparkSession, state_dir: str, submissions: DataFrame, batch_id: int) -> DataFrame:
    """All rows up to a batch of the given submissions, from their buckets alone."""
    buckets = [r["bucket"] for r in submissions.select(_bucket()).distinct().collect()]  # at most BUCKETS
    parts = [p for p in committed_parts(spark, f"{state_dir}/rows") if int(p.rsplit("=", 1)[1]) <= batch_id]
    if not parts:
        return spark.createDataFrame([], BAND_SUBMISSIONS_SCHEMA)
    schema = BAND_SUBMISSIONS_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " ") + ", bucket int"
    rows = spark.read.schema(schema).option("basePath", f"{state_dir}/rows").parquet(*parts)
    return rows.where(F.col("bucket").isin(buckets)).select(BAND_SUBMISSIONS_SCHEMA.names).join(submissions.select("submission_id"), "submission_id", "left_semi")


def _bucket() -> F.Column:
    return F.pmod(F.hash("submission_id"), F.lit(BUCKETS)).alias("bucket")


def _update(spark: SparkSession, state_dir: str, lookups: tuple[DataFrame, DataFrame], arrived: DataFrame, batch_id: int, ended: bool) -> None:
    """Grade what is complete among ``arrived`` and waiting submissions, and write the board of this version."""
    waiting = _latest(spark, f"{state_dir}/waiting", before=batch_id)
    heads = arrived if waiting is None else arrived.unionByName(waiting)
    heads = heads.groupBy("submission_id").agg(F.min("submitted_at").alias("submitted_at"))
    # The last hand-in time so far: those who wait were the latest before this batch.
    latest = heads.agg(F.max("submitted_at")).first()[0]
    previous = _latest(spark, f"{state_dir}/scores", before=batch_id)
    if previous is not None and latest is not None:
        latest = max(latest, previous.agg(F.max("submitted_at")).first()[0] or latest)
    complete = F.lit(True) if ended else F.col("submitted_at") < F.lit(latest)
    write_batch_part(heads.where(~complete), f"{state_dir}/waiting", batch_id)
    graded = heads.where(complete)
    scores = score_submissions(_stored_rows(spark, state_dir, graded, batch_id), *lookups)
    if previous is not None:
        scores = previous.join(graded, "submission_id", "left_anti").unionByName(scores)
    write_batch_part(scores, f"{state_dir}/scores", batch_id)
    fresh = spark.read.parquet(f"{state_dir}/scores/batch_id={batch_id}")
    write_batch_part(team_leaderboard(fresh), f"{state_dir}/leaderboard", batch_id)


def start_leaderboard(
    spark: SparkSession, source_glob: str, base_dir: str, state_dir: str, files_per_batch: int | None = 1, ended: bool = True
) -> None:
    """Grade every available submission file and refresh the leaderboard under ``state_dir``.

    With ``ended`` the files available now are taken to hold all rows of their submissions. Without,
    the submission handed in last waits for a later run, as more of its rows may come.
    """
    lookups = read_table(spark, base_dir, "price_scoring"), read_table(spark, base_dir, "scoring_truth")

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch_part(batch.withColumn("bucket", _bucket()), f"{state_dir}/rows", batch_id, by="bucket")
        _update(batch.sparkSession, state_dir, lookups, submission_headers(batch).select("submission_id", "submitted_at"), batch_id, False)

    subs = table_stream(spark, source_glob, "band_submissions", files_per_batch)
    run_available(subs.writeStream.foreachBatch(apply), f"{state_dir}/checkpoint")
    done = committed_parts(spark, f"{state_dir}/rows")
    if ended and done:
        # This version stands until the next batch, which has the same number and starts from the one before.
        nothing = spark.createDataFrame([], "submission_id long, submitted_at timestamp_ntz")
        _update(spark, state_dir, lookups, nothing, int(done[-1].rsplit("=", 1)[1]) + 1, True)


def read_leaderboard(spark: SparkSession, state_dir: str) -> DataFrame:
    board = _latest(spark, f"{state_dir}/leaderboard")
    if board is None:
        raise FileNotFoundError(f"no leaderboard written under {state_dir}")
    return board.select("round_id", "team", F.col("rank").cast("int"), "best_submission_id", "best_iou", "submissions")


def leaderboard_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``<base_dir>/band_submissions.parquet`` into the live leaderboard and return it."""
    from bandwise.session import work_dir

    state_dir = state_dir or work_dir(spark, "leaderboard_stream")
    start_leaderboard(spark, stream_glob(base_dir, "band_submissions"), base_dir, state_dir, files_per_batch=None)
    return read_leaderboard(spark, state_dir)
