"""Writing result tables to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Reading back cuts the lineage: later steps and retries start from the written files.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
