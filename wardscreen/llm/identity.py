"""One row for each document of a table that may repeat rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscreen.session import run_folder
from wardscreen.sources.writes import write_and_read


def one_row_per_document(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``doc_id``, all columns as they are.

    Of rows that share a ``doc_id`` the one with the greatest text stays, so equal rows become one. Rows
    with a null ``doc_id`` are left as they are. Texts move only for ids that repeat.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = write_and_read(repeated, run_folder(docs.sparkSession, "repeated-ids"))
    if repeated.isEmpty():
        return docs
    order = ["text", *(c for c in docs.columns if c not in ("doc_id", "text"))]
    greatest = (docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(F.struct(*order)).alias("row"))
                .select("doc_id", "row.*").select(docs.columns))
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(greatest)
