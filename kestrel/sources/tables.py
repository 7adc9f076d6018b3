"""Tables in a folder, and plain text files, as batch or streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import is_directory


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir`` (a single file or a folder of parts)."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_state(table: DataFrame) -> str:
    """A name for the present files of a table that :func:`read_table` gave, another one after any change."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return f"{table.select(file.alias('file')).distinct().agg(F.sum(F.pmod('file', F.lit(1 << 40)))).first()[0] or 0:x}"


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The Parquet table ``name`` read as a stream of arriving files.

    A folder-shaped table streams every part file dropped into it. A single-file table is picked
    out of ``tables_dir`` with a file-name filter, because a streaming file source watches folders.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def read_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row ``line`` per line of the text file(s) at ``path`` (any Hadoop filesystem URI).

    ``min_partitions`` raises the number of partitions when the file splits into fewer; that
    redistributes the lines, so apply order-dependent steps such as :func:`drop_header` first.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    if min_partitions and lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(min_partitions)
    return lines
