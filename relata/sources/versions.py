"""Complete versions of a set of tables: readers see a load as a whole or not at all.

Every table of a load goes to a folder of its own. When all are written, one small file that names these folders makes them
the newest version. A load that stops before leaves only folders that no version names. Tables that a load does not change
stay where they are, and earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from relata.session import run_concurrently


class Folders:
    """The few file operations that Spark's own readers and writers lack, on any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        return sorted(found.getPath().getName() for found in self._fs.globStatus(self._path(pattern)) or [])

    def move(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(self._path(source), self._path(target)):
            raise FileExistsError(f"cannot move {source} to {target}")

    def write(self, path: str, text: str) -> None:
        """Writes a small file that appears with all its content at once, and never replaces another."""
        draft = f"{path}.{uuid.uuid4().hex}.draft"
        out = self._fs.create(self._path(draft))
        out.write(bytearray(text.encode()))
        out.close()
        self.move(draft, path)


class TableVersions:
    """The versions under ``root``, numbered from 1."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root, self._folders = spark, root, Folders(spark, root)

    def numbers(self) -> list[int]:
        """All complete versions in ascending order."""
        return [int(name.removesuffix(".json")) for name in self._folders.names(f"{self.root}/versions/*.json")]

    def describe(self, number: int) -> dict:
        """What a version holds: ``tables`` (folder of each table) and what its load noted about itself."""
        path = f"{self.root}/versions/{number:06d}.json"
        return json.loads(self.spark.read.text(path, wholetext=True).first()[0])

    def read(self, number: int | None = None) -> dict[str, DataFrame]:
        """The tables of a version, by default of the newest one."""
        number = self.numbers()[-1] if number is None else number
        return {name: self.spark.read.parquet(f"{self.root}/{folder}")
                for name, folder in self.describe(number)["tables"].items()}

    def publish(self, tables: Mapping[str, DataFrame], **notes: object) -> int:
        """Writes the given tables and makes them, with all others of the newest version, the next version."""
        numbers = self.numbers()
        folders = self.describe(numbers[-1])["tables"] if numbers else {}
        new = {name: f"tables/{name}/{uuid.uuid4().hex}" for name in tables}
        run_concurrently({name: (lambda df=df, folder=new[name]: df.write.parquet(f"{self.root}/{folder}"))
                          for name, df in tables.items()})
        number = numbers[-1] + 1 if numbers else 1
        self._folders.write(f"{self.root}/versions/{number:06d}.json", json.dumps({"tables": {**folders, **new}, **notes}))
        return number
