"""Landing the cohort's gzip CSV exports as typed Parquet tables.

Columns are chosen by their header name, never by position, so exports with reordered or extra
columns land the same. Values that do not parse become null. Gzip files cannot be split, so each
file is one task; the landed Parquet is splittable for every later job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Typed columns of each export, in landing order.
COHORT_COLUMNS = {
    "chartevents": [("subject_id", "bigint"), ("hadm_id", "bigint"), ("stay_id", "bigint"),
                    ("charttime", "timestamp_ntz"), ("storetime", "timestamp_ntz"), ("itemid", "bigint"),
                    ("valuenum", "double"), ("valueuom", "string"), ("warning", "int")],
    "prescriptions": [("subject_id", "bigint"), ("hadm_id", "bigint"), ("pharmacy_id", "bigint"),
                      ("starttime", "timestamp_ntz"), ("stoptime", "timestamp_ntz"), ("drug", "string"),
                      ("dose_val_rx", "string"), ("dose_unit_rx", "string"), ("route", "string")],
    "transfers": [("subject_id", "bigint"), ("hadm_id", "bigint"), ("transfer_id", "bigint"),
                  ("eventtype", "string"), ("careunit", "string"), ("intime", "timestamp_ntz"),
                  ("outtime", "timestamp_ntz")],
}


def read_cohort_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one export: header names select the columns, each value is cast leniently.

    A missing file fails the read. Unquoted empty fields are nulls; quoted empty strings stay text.
    """
    # With a null marker that never occurs, Spark reads an unquoted empty field as null and a
    # quoted empty field as the empty string.
    raw = (spark.read.option("header", True).option("nullValue", "\u0000").option("quote", '"').option("escape", '"')
           .option("multiLine", True).option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    missing = [c for c, _ in COHORT_COLUMNS[table] if c not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return raw.select(*[(F.col(c) if t == "string" else F.col(c).try_cast(t)).alias(c)
                        for c, t in COHORT_COLUMNS[table]])


def land_cohort_csv(spark: SparkSession, paths: dict[str, str], out_dir: str) -> DataFrame:
    """Land each export under ``out_dir/<table>`` and report the rows landed per table."""
    counts = []
    for table in COHORT_COLUMNS:
        if table not in paths:
            raise ValueError(f"no export given for {table}")
        target = os.path.join(out_dir, table)
        read_cohort_csv(spark, paths[table], table).write.mode("overwrite").parquet(target)
        counts.append((table, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "table_name string, rows_landed bigint")
