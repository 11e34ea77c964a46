"""Stored tables that change together.

A release lists, for every table, the folders whose files make it up. Data is written to new
folders first, and the list last, as the next version of one small stored table. Readers take
the last complete list, so they find all new tables or all previous ones, also while a
job writes and after it was stopped. A release names only the parts that it replaces, adds or
keeps, so a change of one month need not write the others again.

Folders that no release names any more are never removed here, as readers may still
use them. One writer at a time may release.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketstar.sources.stored import publish_table, read_table

#: The folders of each table, by the name of the part that each holds.
Parts = dict[str, dict[str, str]]


class ReleasedTables:
    """The tables under ``root``, as of the last release."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def parts(self) -> Parts:
        """What the last release lists; empty before the first one."""
        try:
            listed = read_table(self.spark, f"{self.root}/releases").collect()
        except FileNotFoundError:
            return {}
        found: Parts = {}
        for row in listed:
            found.setdefault(row.table_name, {})[row.part] = row.path
        return found

    def read(self, table: str, parts: Parts | None = None) -> DataFrame:
        """A table as of the last release, or as ``parts`` list it."""
        folders = (self.parts() if parts is None else parts).get(table)
        if not folders:
            raise KeyError(f"no release under {self.root} holds the table {table}")
        return self.spark.read.parquet(*sorted(folders.values()))

    def write(self, table: str, df: DataFrame) -> str:
        """Write rows to a new folder of the table; nobody sees them before a release names it."""
        folder = f"{self.root}/tables/{table}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return folder

    def write_split(self, table: str, df: DataFrame, column: str) -> dict[str, str]:
        """As ``write``, with a folder for each value of a text column, which is left out of the files.

        The values must be few. Rows of one value are spread over as many tasks as their size asks for.
        """
        folder = f"{self.root}/tables/{table}/{uuid.uuid4().hex}"
        df.hint("rebalance", column).write.partitionBy(column).parquet(folder)
        holders = {file.split("/")[-2] for file in self.spark.read.parquet(folder).inputFiles()}
        return {holder.removeprefix(f"{column}="): f"{folder}/{holder}" for holder in holders}

    def release(self, parts: Mapping[str, Mapping[str, str]]) -> None:
        """Make ``parts`` the current contents of all tables, at once."""
        rows = [(table, part, path) for table, held in parts.items() for part, path in held.items()]
        listed = self.spark.createDataFrame(rows, "table_name string, part string, path string")
        publish_table(listed.coalesce(1), f"{self.root}/releases")
