"""Public copies of tables, each switched to its next version as a whole.

A version is first written where no reader looks (``<table>/rows/version=<id>``). A small
record under ``<table>/published`` then makes it the public one. Readers who began on an
earlier version can finish, as nothing is deleted."""

from __future__ import annotations

import re
import time
import uuid
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class PublicTables:
    """The public copies under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _folder(self, name: str) -> str:
        return f"{self.root}/{quote(name, safe='')}"

    def write(self, name: str, rows: DataFrame) -> str:
        """Write a version that isn't public yet, and return its id."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._folder(name)}/rows/version={version}")
        return version

    def version(self, name: str, version: str) -> DataFrame:
        """The rows of a written version."""
        return self.spark.read.parquet(f"{self._folder(name)}/rows/version={version}")

    def publish(self, name: str, version: str) -> None:
        """Make a written version the public one."""
        self.spark.range(1).coalesce(1).write.parquet(f"{self._folder(name)}/published/version={version}")

    def read(self, name: str) -> DataFrame | None:
        """The public copy, or None if there is none."""
        folder = f"{self._folder(name)}/published"
        try:
            files = self.spark.read.schema("id long, version string").option("basePath", folder).parquet(
                folder).inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        found = {m[1] for m in (re.search(r"/version=([^/]+)/", file) for file in files) if m}
        return self.version(name, max(found)) if found else None
