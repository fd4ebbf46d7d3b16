"""Stream sources, idempotent per-batch sinks and the final read."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from haemoflow.sources.publish import read_if_written
from haemoflow.sources.schemas import schema


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's extracts in ``folder``, each a file or a folder of part files, as a stream with the declared schema."""
    reader = spark.readStream.schema(schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}")


def batch_folder_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to ``sink/batch_id=<n>`` (overwrite)."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def run_until_caught_up(stream: DataFrame, sink_fn, checkpoint: str, output_mode: str = "append", name: str | None = None):
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink_fn)
    if name:
        writer = writer.queryName(name)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def latest(spark: SparkSession, sink: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Latest row per key across the sink's batch folders (a later batch supersedes)."""
    df = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc(), F.col("_seq").desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").select(*columns)
