"""Quarantine tables: rows a job sets aside, kept verbatim for inspection.

Publishing replaces the table's earlier contents, so rerunning a job on the
same input leaves the same quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_quarantine(spark: SparkSession, rows: DataFrame, target, name: str) -> DataFrame:
    """Write ``rows`` to ``target`` as table ``name``; return the table read back."""
    target.publish(rows, name)
    return target.read(spark, name)
