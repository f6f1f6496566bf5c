"""Intermediate tables written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.session import fresh_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    It cuts the lineage: what is built on the result survives lost executors
    without repeating the work behind it.
    """
    path = fresh_work_dir(df.sparkSession, label) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_documents(docs: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """One row of ``docs`` for each value in the only column of ``wanted``.

    ``key`` gives the value of a row and is never null. One shuffle of the
    documents serves both the selection and the removal of repeated rows.
    """
    return (docs.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
            .join(wanted.toDF("key"), "key", "left_semi").dropDuplicates(["key"]).select("doc.*"))
