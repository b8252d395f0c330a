"""A table stored in parts, of which every version writes only those that changed.

Version ``n`` lies in a folder of its own, with one folder per part. The table
as of a version is made of the newest folder of each part up to there, so a
small change to a long history costs no more than the parts that it touches,
and older versions stay readable. Which version counts is for the caller to
record, after it is written; a version written again replaces itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

VERSION, PART = "versao", "parte"


class VersionedParts:
    """Rows of ``schema`` under ``root``; ``part`` names the part of a row, from letters, digits and hyphens."""

    def __init__(self, spark: SparkSession, root: str, schema: str, part: Column):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.part = part
        self._stored: dict[int, set[str]] | None = None

    def _parts(self) -> dict[int, set[str]]:
        """The parts that each version wrote. Read from the folders once, then kept current."""
        if self._stored is None:
            self._stored = {}
            try:
                rows = self.spark.read.schema(f"{self.schema}, {VERSION} int, {PART} string").orc(self.root)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                return self._stored
            for row in rows.select(VERSION, PART).distinct().collect():
                self._stored.setdefault(row[VERSION], set()).add(row[PART])
        return self._stored

    def read(self, version: int, parts: Iterable[str] | None = None) -> DataFrame:
        """The table as of ``version``, or only the given parts of it."""
        newest = {part: v for v, own in sorted(self._parts().items()) if v <= version for part in own}
        wanted = newest if parts is None else newest.keys() & set(parts)
        folders = [f"{self.root}/{VERSION}={newest[part]}/{PART}={part}" for part in sorted(wanted)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).orc(folders)

    def update(self, changes: DataFrame, version: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Write ``version``: what ``merge`` makes of the parts that ``changes`` touch and of ``changes``.

        ``merge`` may not leave a touched part without rows. ``changes`` is read twice.
        """
        parts = {row[0] for row in changes.select(self.part).distinct().collect()}
        merged = merge(self.read(version - 1, parts), changes).withColumn(PART, self.part)
        merged.hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).orc(f"{self.root}/{VERSION}={version}")
        self._parts()[version] = parts
