"""Publishing tables.

A target says where published tables go. Each publish replaces the table's
earlier contents, so rerunning a job on the same input leaves the same tables.

* ``ParquetTarget(root)``   -> ``<root>/<name>/version-<n>`` Parquet folders. A
  publish writes a new version, and readers take the last complete one, so a
  run that stops while it writes leaves the table as it was. Earlier versions
  stay until whoever owns the folder clears them.
* ``CatalogTarget(db)``     -> ``saveAsTable`` in the session catalog.
* ``JdbcTarget(url, ...)``  -> a relational database through Spark's JDBC source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidings.sources.paths import child_names, path_exists


@dataclass(frozen=True)
class ParquetTarget:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _versions(self, spark: SparkSession, name: str) -> list[str]:
        return [v for v in child_names(spark, self.path(name)) if v.startswith("version-")]

    def _last_complete(self, spark: SparkSession, name: str) -> str | None:
        folders = (f"{self.path(name)}/{v}" for v in reversed(self._versions(spark, name)))
        return next((f for f in folders if path_exists(spark, f"{f}/_SUCCESS")), None)

    def exists(self, spark: SparkSession, name: str) -> bool:
        return self._last_complete(spark, name) is not None

    def publish(self, df: DataFrame, name: str) -> None:
        last = max((int(v.removeprefix("version-")) for v in self._versions(df.sparkSession, name)), default=0)
        df.write.parquet(f"{self.path(name)}/version-{last + 1:09}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self._last_complete(spark, name) or self.path(name))


@dataclass(frozen=True)
class CatalogTarget:
    database: str | None = None

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def publish(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").saveAsTable(self.qualified(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(self.qualified(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self.qualified(name))


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 10000
    num_partitions: int | None = None

    def publish(self, df: DataFrame, name: str) -> None:
        writer = (df.write.mode("overwrite").format("jdbc")
                  .option("url", self.url).option("dbtable", name)
                  .option("batchsize", str(self.batch_size)))
        if self.num_partitions:
            writer = writer.option("numPartitions", str(self.num_partitions))
        for key, value in self.properties.items():
            writer = writer.option(key, value)
        writer.save()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", name)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader.load()

    def exists(self, spark: SparkSession, name: str) -> bool:
        settings = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            settings.setProperty(key, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(self.url, settings)
        try:
            return connection.getMetaData().getTables(None, None, name, None).next()
        finally:
            connection.close()

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Run SQL inside the database (aggregates are pushed down this way)."""
        reader = spark.read.format("jdbc").option("url", self.url).option("query", sql)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader.load()
