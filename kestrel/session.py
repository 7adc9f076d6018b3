"""Where jobs keep intermediate and output data.

The library never invents machine-local folders. Iterative jobs and merges cut their lineage by
writing intermediate tables into fresh folders under the folder the cluster names in
``spark.checkpoint.dir`` (see :func:`materialize`); jobs that write results put them under
``spark.kestrel.output.dir`` when set, else under the session's ``spark.sql.warehouse.dir``. Both
are expected to be shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.kestrel.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, or one under :func:`output_root` when the session names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or f"{output_root(spark)}/checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the shared checkpoint folder and
    return it read back: lineage is cut, the rows survive executor loss, the work runs once, and
    the planner sees the exact size of the result."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/kestrel"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A folder under :func:`output_root` for one named output."""
    return "/".join([output_root(spark), *parts])


def source_tag(source: str) -> str:
    """A short stable tag of a source folder, so outputs derived from different sources never mix."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]


def derived_path(spark: SparkSession, name: str, source: str, *parts: str) -> str:
    """Default folder of output ``name`` computed from the tables in ``source``."""
    return output_path(spark, name, source_tag(source), *parts)


def result_path(spark: SparkSession, name: str, source: str, *parts: str) -> str:
    """A fresh folder for one run's results, so earlier results of the same job stay readable."""
    return derived_path(spark, name, source, f"run-{uuid.uuid4().hex}", *parts)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the checkpoint folder for one run's staging data."""
    return f"{checkpoint_dir(spark).rstrip('/')}/kestrel-{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on whatever filesystem its URI names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing directory."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest of the folders ``version=1``, ``version=2``, ... in ``root``, or None without any.

    A table that is replaced as a whole gets a new version each time. Earlier ones stay, so whoever
    reads them is not disturbed.
    """
    if not path_exists(spark, root):
        return None
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    listed = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    numbers = [int(m[1]) for f in listed if (m := re.fullmatch(r"version=(\d+)", f.getPath().getName()))]
    return f"{root}/version={max(numbers)}" if numbers else None


def next_version(spark: SparkSession, root: str) -> str:
    """The folder that follows :func:`current_version`."""
    current = current_version(spark, root)
    return f"{root}/version={int(current.rpartition('=')[2]) + 1 if current else 1}"


def publish(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` into a fresh folder and then rename it to ``path``, so readers see all or nothing.

    When another run has published ``path`` in the meantime, that one stays.
    """
    spark = df.sparkSession
    written = f"{path}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(written)
    if not path_exists(spark, path):
        jvm = spark.sparkContext._jvm
        source, target = jvm.org.apache.hadoop.fs.Path(written), jvm.org.apache.hadoop.fs.Path(path)
        source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target)
