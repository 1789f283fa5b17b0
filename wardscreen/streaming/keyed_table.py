"""A keyed result table kept current by micro-batches.

Each micro-batch writes its changed rows into its own ``batch_id=<n>`` folder, replacing that
folder if the batch runs again after a failure, so a replayed batch never adds rows twice. The
current table is the newest version of every key.

Batches are kept in generations, each twice as long as the one before. A generation opens with the
current table as it then was, so readers need the newest generation only, and all the copying
together writes each row a bounded number of times however many batches there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardscreen.sources.tables import folder_names, path_exists

#: Batches of the first generation.
FIRST_GENERATION = 16


def _generation(batch_id: int) -> int:
    return (batch_id // FIRST_GENERATION).bit_length()


def _folder(path: str, generation: int) -> str:
    return f"{path}/generation={generation}"


def _opening(generation: int) -> int:
    """The last batch that a generation's opening table covers."""
    return FIRST_GENERATION * 2 ** (generation - 1) - 1


def _is_open(spark: SparkSession, path: str, generation: int) -> bool:
    """Whether a generation can be read alone: the first, or one with a complete opening table."""
    return generation == 0 or path_exists(
        spark, f"{_folder(path, generation)}/batch_id={_opening(generation)}/_SUCCESS")


def _newest(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of every key; a key has at most one version a batch."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return versions.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v", "batch_id")


def write_batch(df: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    """Write one micro-batch's changed rows; re-running the same batch replaces them."""
    spark, generation = df.sparkSession, _generation(batch_id)
    if not _is_open(spark, path, generation):
        current = read_current(spark, path, keys)
        if current is not None:
            current.write.mode("overwrite").parquet(f"{_folder(path, generation)}/batch_id={_opening(generation)}")
    df.write.mode("overwrite").parquet(f"{_folder(path, generation)}/batch_id={batch_id}")


def read_current(spark: SparkSession, path: str, keys: list[str], empty_schema: str | None = None) -> DataFrame | None:
    """The newest row of every key. While no batch has been written it is an empty table of
    ``empty_schema``, or None."""
    written = sorted((int(name.split("=")[1]) for name in folder_names(spark, path) if "=" in name), reverse=True)
    for generation in written:
        if _is_open(spark, path, generation):
            return _newest(spark.read.parquet(_folder(path, generation)), keys)
    return spark.createDataFrame([], empty_schema) if empty_schema else None


def table_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
