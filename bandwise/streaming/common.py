"""Shared pieces of the streaming jobs: file sources and batch-keyed outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.sources.tables import SCHEMAS, bind_schema

#: Input of one micro-batch where files aren't counted: many small files then cost no more batches than a few large ones.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, path_glob: str, table: str, files_per_batch: int | None = 1) -> DataFrame:
    """A file stream of a project table: parquet files matching ``path_glob``, bound by name.

    A micro-batch takes ``files_per_batch`` files, or with None as many as hold ``BATCH_BYTES``.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = reader.option(*limit)
    return bind_schema(reader.parquet(path_glob), SCHEMAS[table], table)


def stream_glob(base_dir: str, table: str) -> str:
    """Glob that matches ``<base_dir>/<table>.parquet`` (a file or a folder of files)."""
    return f"{base_dir.rstrip('/')}/{table}[.]parquet"


def write_batch_part(df: DataFrame, root: str, batch_id: int, by: str | None = None) -> str:
    """Write one micro-batch's rows under ``root/batch_id=<id>``, in a folder per value of ``by`` if given, replacing a replay's output."""
    path = f"{root}/batch_id={batch_id}"
    writer = df.write.mode("overwrite")
    (writer.partitionBy(by) if by else writer).parquet(path)
    return path


def committed_parts(spark: SparkSession, root: str) -> list[str]:
    """Batch folders under ``root`` whose write completed, in batch order, in any store that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(path):
        return []
    names = [f.getPath().getName() for f in store.listStatus(path)]
    batches = sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))
    parts = [f"{root}/batch_id={b}" for b in batches]
    return [p for p in parts if store.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{p}/_SUCCESS"))]


def read_parts(spark: SparkSession, root: str, schema) -> DataFrame:
    parts = committed_parts(spark, root)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


def run_available(writer, checkpoint: str):
    """Start a stream that processes everything available, then stops; wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def late_days(dt_col: str = "dt") -> F.Column:
    return F.datediff(F.to_date("ingested_at"), F.col(dt_col))
