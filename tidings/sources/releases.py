"""Tables that change together, kept as large base files and small change files.

A release names the files of every table. An update writes only its changed
rows, as files of their own, and then publishes the next release; readers merge
the changes into the base as they read. Since readers follow the last complete
release, all tables change at once, a run that stops midway changes nothing
for them, and earlier releases stay readable without a copy of their rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.lookup import bounded_broadcast
from tidings.sources.paths import child_names, make_folder, remove_own_folder
from tidings.sources.sinks import ParquetTarget


@dataclass(frozen=True)
class KeptTable:
    """A table's columns as DDL and its key; without a key, changes are rows to add."""

    schema: str
    key: str | None = None


@dataclass
class Releases:
    """The numbered releases of ``tables`` under ``target``.

    ``catalog`` is the name of the small table that lists each release's files.
    After ``most_changes`` changes a table is written anew as a base, so that reading
    never merges more. One job at a time may publish.
    """

    target: ParquetTarget
    tables: dict[str, KeptTable]
    catalog: str = "releases"
    most_changes: int = 16
    made: set[str] = field(default_factory=set)

    def folders(self, spark: SparkSession) -> dict[int, dict[str, list[str]]]:
        """Each release's tables with their folders: the base, then changes in order."""
        found: dict[int, dict[str, list[str]]] = {}
        if self.target.exists(spark, self.catalog):
            for r in self.target.read(spark, self.catalog).orderBy("release", "name", "place").collect():
                found.setdefault(r["release"], {}).setdefault(r["name"], []).append(r["folder"])
        return found

    def _publish(self, spark: SparkSession, releases: dict[int, dict[str, list[str]]]) -> None:
        rows = [(n, name, i, folder) for n, tables in releases.items() for name, own in tables.items()
                for i, folder in enumerate(own)]
        self.target.publish(spark.createDataFrame(rows, "release int, name string, place int, folder string").coalesce(1),
                            self.catalog)

    def numbers(self, spark: SparkSession) -> list[int]:
        return sorted(self.folders(spark))

    def read(self, spark: SparkSession, name: str, release: int | None = None) -> DataFrame:
        """A table as of ``release``, by default the last; empty before the first."""
        releases = self.folders(spark)
        if release is not None and release not in releases:
            raise KeyError(f"there is no release {release}")
        chosen = releases.get(release if release is not None else max(releases, default=0), {})
        return self.merged(spark, name, chosen.get(name, []))

    def merged(self, spark: SparkSession, name: str, folders: list[str]) -> DataFrame:
        """The rows that the files in ``folders`` make up."""
        table = self.tables[name]
        if not folders:
            return spark.createDataFrame([], table.schema)
        rows = spark.read.schema(table.schema)
        if table.key is None:
            return rows.parquet(*folders)
        base, changes = rows.parquet(folders[0]), folders[1:]
        if not changes:
            return base
        later = reduce(DataFrame.unionAll, (
            spark.read.schema(f"{table.schema}, removed boolean").parquet(f).withColumn("place", F.lit(i))
            for i, f in enumerate(changes)))
        last = (later.groupBy(F.col(table.key).alias("changed"))
                .agg(F.max_by(F.struct(*base.columns, "removed"), "place").alias("row")))
        kept = base.join(bounded_broadcast(last.select("changed")),
                         F.col(table.key).eqNullSafe(F.col("changed")), "left_anti")
        return kept.unionAll(last.filter("not row.removed").select("row.*").drop("removed"))

    def draft(self, spark: SparkSession) -> Draft:
        """The next release, which starts as the last one."""
        releases = self.folders(spark)
        return Draft(self, spark, {name: list(own) for name, own in releases.get(max(releases, default=0), {}).items()})

    def restore(self, spark: SparkSession, release: int) -> int:
        """Publish an earlier release again, as the last one; its number."""
        releases = self.folders(spark)
        number = max(releases) + 1
        self._publish(spark, releases | {number: releases[release]})
        return number

    def compact(self, spark: SparkSession) -> None:
        """Write the last release's tables without change files; its rows stay the same."""
        releases, draft = self.folders(spark), self.draft(spark)
        for name, own in draft.folders.items():
            if len(own) > 1:
                draft.replace(name, draft.read(name))
        self._publish(spark, releases | {max(releases): draft.folders})

    @contextmanager
    def held(self, spark: SparkSession, release: int) -> Iterator[None]:
        """While this lasts, ``expire`` spares ``release``, in whatever job it runs."""
        mark = f"{self.target.path(self.catalog)}_held/{release}-{uuid.uuid4().hex}"
        make_folder(spark, mark)
        try:
            yield
        finally:
            remove_own_folder(spark, mark)

    def expire(self, spark: SparkSession, keep: int) -> list[str]:
        """Withdraw all releases but the last ``keep`` and those held by readers.

        Files that no release needs any more are removed if this object wrote
        them. The folders of other ones are returned, for the owner to clear.
        """
        releases = self.folders(spark)
        held = {int(mark.split("-")[0]) for mark in child_names(spark, f"{self.target.path(self.catalog)}_held")}
        stay = {n: own for n, own in releases.items() if n in held or n in sorted(releases)[-max(keep, 1):]}
        if len(stay) < len(releases):
            self._publish(spark, stay)
        files = lambda of: {f for tables in of.values() for own in tables.values() for f in own}
        unused = (files(releases) | self.made) - files(stay)
        for folder in unused & self.made:
            remove_own_folder(spark, folder)
        left = unused - self.made
        self.made -= unused
        return sorted(left)


@dataclass
class Draft:
    """A release in the making; readers don't see it before ``publish``."""

    store: Releases
    spark: SparkSession
    folders: dict[str, list[str]]

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = f"{self.store.target.path(name)}/{uuid.uuid4().hex}"
        self.store.made.add(folder)
        rows.hint("rebalance").write.parquet(folder)
        return folder

    def read(self, name: str) -> DataFrame:
        return self.store.merged(self.spark, name, self.folders.get(name, []))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Let ``rows`` be the whole table."""
        self.folders[name] = [self._write(name, rows)]

    def change(self, name: str, rows: DataFrame) -> None:
        """Change the rows of a table with a key, or add ``rows`` to one without.

        With a key, ``rows`` has one row for each changed key and a column ``removed``.
        """
        own = self.folders.get(name, [])
        if own:
            self.folders[name] = [*own, self._write(name, rows)]
        else:
            self.replace(name, rows.filter("not removed").drop("removed") if self.store.tables[name].key else rows)
        if len(self.folders[name]) > self.store.most_changes + 1:
            self.replace(name, self.read(name))

    def share(self, name: str, other: str) -> None:
        """Let the table ``name`` have the rows of ``other``, without a copy."""
        self.folders[name] = list(self.folders[other])

    def publish(self) -> int:
        releases = self.store.folders(self.spark)
        number = max(releases, default=0) + 1
        self.store._publish(self.spark, releases | {number: self.folders})
        return number
