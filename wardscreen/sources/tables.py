"""Loading the input tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _on_file_system(spark: SparkSession, path: str):
    """The file system (local, HDFS or an object store) that holds ``path``, and the path there."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = _on_file_system(spark, path)
    return files.exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in ``path``; none if it does not exist."""
    files, hadoop_path = _on_file_system(spark, path)
    return [f.getPath().getName() for f in files.listStatus(hadoop_path)] if files.exists(hadoop_path) else []


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into SQL NULL so that comparisons and aggregates treat it as missing.

    In Spark ``NaN > 120`` is true and NaN sorts above every number; in the screening rules a
    NaN reading must behave like a missing one.
    """
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})
