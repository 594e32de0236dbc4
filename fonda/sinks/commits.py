"""A log of numbered entries, kept as small files beside the data that they describe.

Data is first written to a folder that nobody reads yet; adding an entry that
names the folder makes it part of a dataset. An entry appears whole or not at
all, and an existing one is never replaced, so a job that breaks off leaves
nothing half done and two jobs can't both take the same number.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from fonda.sinks.tables import file_system, read_text, write_text


class AlreadyCommittedError(RuntimeError):
    """Raised when another job has added the entry first."""


class CommitLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def numbers(self) -> list[int]:
        """The numbers of all entries, in order."""
        fs, folder = file_system(self.spark, self.path)
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(int(name) for name in names if name.isdigit())

    def read(self, number: int) -> dict:
        return json.loads(read_text(self.spark, f"{self.path}/{number}") or "{}")

    def entries(self) -> list[dict]:
        """All entries, read in parallel, in no order."""
        if not self.numbers():
            return []
        return [json.loads(r[0]) for r in self.spark.read.text(self.path, wholetext=True).collect()]

    def last(self) -> tuple[int, dict]:
        """The newest entry with its number, or (-1, {})."""
        numbers = self.numbers()
        return (numbers[-1], self.read(numbers[-1])) if numbers else (-1, {})

    def add(self, number: int, entry: dict) -> None:
        """Add an entry; AlreadyCommittedError if there is one with this number."""
        whole = f"{self.path}/.{number}-{uuid.uuid4().hex}"
        write_text(self.spark, whole, json.dumps(entry))
        sc = self.spark.sparkContext
        jvm = sc._jvm
        source, target = jvm.org.apache.hadoop.fs.Path(whole), jvm.org.apache.hadoop.fs.Path(f"{self.path}/{number}")
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), sc._jsc.hadoopConfiguration())
        # Unlike FileSystem.rename, this never replaces a file.
        no_options = sc._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            files.rename(source, target, no_options)
        except Py4JJavaError as e:
            if "FileAlreadyExists" in str(e.java_exception):
                raise AlreadyCommittedError(f"{target} exists") from e
            raise
