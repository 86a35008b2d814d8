"""Migrated tables kept in a folder, so that later loads build on what earlier ones wrote."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from relata.plans import specs
from relata.plans.integrity import write_tables
from relata.plans.migration import DEFAULT_AS_OF, MigrationBuilder, conform
from relata.sources.tables import read_source
from relata.sources.versions import Folders

#: Folder of the records set aside, one folder for each source.
QUARANTINE = "quarantine"


def is_written(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` was completed; a stopped first write leaves no success marker."""
    return Folders(spark, path).exists(f"{path}/_SUCCESS")


class StoredTables:
    """The tables under ``target``; one that is not there yet is built from ``<base_dir>/maestra.parquet``.

    :meth:`ensure` also writes the built ones, which makes ``target`` the base of the next load.
    """

    def __init__(self, spark: SparkSession, base_dir: str, target: str, as_of=DEFAULT_AS_OF):
        self.spark = spark
        self.target = target
        self._builder = MigrationBuilder(read_source(spark, base_dir), as_of, stage=True)
        self._folders = Folders(spark, target)
        staged = [name for name in self._folders.names(f"{target}/_replacing/*") if name != QUARANTINE]
        staged += [f"{QUARANTINE}/{name}" for name in self._folders.names(f"{target}/_replacing/{QUARANTINE}/*")]
        for name in staged:
            if is_written(spark, self._staged(name)) and not self._folders.exists(self.path(name)):
                self._folders.move(self._staged(name), self.path(name))

    def path(self, name: str) -> str:
        return f"{self.target}/{name}"

    def _staged(self, name: str) -> str:
        return f"{self.target}/_replacing/{name}"

    def missing(self, names: Iterable[str]) -> list[str]:
        return [n for n in names if not is_written(self.spark, self.path(n))]

    def __getitem__(self, name: str) -> DataFrame:
        return self._builder[name] if self.missing([name]) else self.spark.read.parquet(self.path(name))

    def build(self, names: Iterable[str]) -> None:
        """Builds those of the named tables that are not stored, side by side; they must not need each other."""
        self._builder.build(self.missing(names))

    def ensure(self, names: Iterable[str] = tuple(s.name for s in specs.TABLES)) -> None:
        """Builds and writes those of the named tables that are not stored yet."""
        missing = self.missing(names)
        if {"Cliente", "Empresa", "Publicacion"} & set(missing):
            self._builder["Rol"]
            self._builder.build(["Usuario", "Domicilio", "Rubro", "Visibilidad"])
        self._builder.build([n for n in missing if n in ("Cliente", "Empresa", "Publicacion")])
        write_tables({n: conform(self._builder[n], n) for n in missing}, self.target)

    def append(self, name: str, rows: DataFrame) -> None:
        """Adds rows to a stored table."""
        conform(rows, name).write.mode("append").parquet(self.path(name))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Puts a new version of a stored table in the place of the old one."""
        self._swap(name, conform(rows, name))

    def quarantined(self, source: str) -> DataFrame:
        """Id and reason of the records of ``source`` that are set aside."""
        path, schema = self.path(f"{QUARANTINE}/source={source}"), "id bigint, reason string"
        return self.spark.read.schema(schema).parquet(path) if self._folders.exists(path) else self.spark.createDataFrame([], schema)

    def replace_quarantined(self, source: str, rows: DataFrame) -> None:
        """Replaces id and reason of the records of ``source`` that are set aside."""
        self._swap(f"{QUARANTINE}/source={source}", rows.select("id", "reason"))

    def _swap(self, name: str, rows: DataFrame) -> None:
        """Writes ``rows`` beside the folder ``name``, then puts them in its place; the old one moves to ``_replaced``.

        The new version is complete before the old one moves. After a stop between the two moves, the next job that opens
        the tables makes the second one.
        """
        rows.write.mode("overwrite").parquet(self._staged(name))
        if self._folders.exists(self.path(name)):
            self._folders.move(self.path(name), f"{self.target}/_replaced/{name}-{uuid.uuid4().hex}")
        self._folders.move(self._staged(name), self.path(name))
