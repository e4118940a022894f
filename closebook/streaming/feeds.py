"""File stream reader for source tables, and the writer settings shared by all streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from closebook.sources.schemas import TABLES, to_ddl


def read_feed(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream with the declared schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def create_stream_writer(
    df: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that checkpoints under ``folder``. With no ``interval``, it uses the ``availableNow`` trigger."""
    writer = df.writeStream.option("checkpointLocation", f"{folder}/progress")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
