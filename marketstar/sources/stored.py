"""Stored tables that stay readable while, and after, a rebuild fails.

Each rebuild writes a folder of its own, ``<path>/version=<n>``. Spark adds the
file ``_SUCCESS`` to it last, and readers take the highest version that has one.
Earlier versions are never removed here, as others may still read them; delete
them when no reader needs them any more. One writer at a time may rebuild a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, path: str, inside: str = "") -> list[int]:
    """Numbers of the table's versions, or of those only that hold the file ``inside``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version=*{inside}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [f.getPath().getParent() if inside else f.getPath() for f in found]
    return sorted(int(f.getName().split("=")[1]) for f in folders)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the table's next version and return the stored table.

    Zstandard halves ids made of hexadecimal digits, which Spark's default codec leaves as long as they are.
    """
    following = max(_versions(df.sparkSession, path), default=0) + 1
    df.write.parquet(f"{path.rstrip('/')}/version={following}", compression="zstd")
    return read_table(df.sparkSession, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The last complete version of a stored table."""
    complete = _versions(spark, path, "/_SUCCESS")
    if not complete:
        raise FileNotFoundError(f"no complete version of a table in {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/version={complete[-1]}")
