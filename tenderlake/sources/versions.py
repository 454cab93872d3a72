"""Tables whose new contents appear all at once.

A load writes its tables to a folder of their own. A small numbered file then names that folder and
the tables in it, which makes them current. Each table is read from the last such folder that has it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class ConflictError(RuntimeError):
    """Another load has changed the tables while this one ran."""


@dataclass
class Versions:
    spark: SparkSession
    location: str

    def _files(self, path: str) -> tuple:
        file = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return file.getFileSystem(self.spark._jsc.hadoopConfiguration()), file

    def exists(self, path: str) -> bool:
        fs, file = self._files(path)
        return fs.exists(file)

    def last_commit(self) -> int:
        """The number of the latest commit, 0 if there is none. A load notes it before it reads."""
        fs, folder = self._files(f"{self.location}/commits")
        return max([int(f.getPath().getName()) for f in fs.listStatus(folder)] if fs.exists(folder) else [], default=0)

    def current(self, name: str) -> str | None:
        """The folder with a table's contents: that of the last commit that wrote it."""
        return self.contents([name]).get(name)

    def contents(self, names: Iterable[str]) -> dict[str, str]:
        """The folders of all given tables that have been written."""
        wanted, found = set(names), {}
        for number in range(self.last_commit(), 0, -1):
            if not wanted:
                break
            fs, record = self._files(f"{self.location}/commits/{number:09d}")
            if not fs.getFileStatus(record).getLen():
                continue  # its writer stopped before it was complete
            stream = fs.open(record)
            version, *tables = stream.readUTF().split()
            stream.close()
            found |= {name: f"{self.folder(version)}/{name}" for name in wanted.intersection(tables)}
            wanted -= found.keys()
        return found

    def folder(self, version: str) -> str:
        return f"{self.location}/versions/{version}"

    def commit(self, version: str, tables: list[str], after: int) -> None:
        """Make the tables written to a version current, all at once.

        ``after`` is the last commit when this load began to read. If another load has committed
        since, its number is taken and this one fails rather than undo it.
        """
        fs, record = self._files(f"{self.location}/commits/{after + 1:09d}")
        try:
            stream = fs.create(record, False)
        except Py4JJavaError as e:
            raise ConflictError(f"another load has changed {self.location} since commit {after}") from e
        stream.writeUTF(" ".join([version, *tables]))
        stream.close()
