"""A write-ahead journal for table overwrites, so that an interrupted overwrite loses no data.

Overwriting Parquet files is not atomic, so the new rows are first staged in full next to the table
and marked as ready. That marker is the commit point: readers then use the staged rows, and the next
writer completes the swap if the current one fails.
"""

import uuid
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import SparkSession

from censario.storage import exists, list_folder, make_folder


@dataclass(frozen=True)
class TableSwap:
    """One overwrite in a table's ``journal`` folder. Its staged rows may expire once it is done."""

    spark: SparkSession
    journal: str
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def pending(cls, spark: SparkSession, journal: str) -> Self | None:
        """Return any swap that is ready but not done. Writers finish it before starting another."""
        if not exists(spark, f"{journal}/ready"):
            return None
        ready, done = (
            set(list_folder(spark, f"{journal}/{state}")) for state in ("ready", "done")
        )
        return next((cls(spark, journal, name) for name in ready - done), None)

    @property
    def path(self) -> str:
        """The staging path for the new rows."""
        return f"{self.journal}/rows/{self.name}"

    def mark_ready(self) -> None:
        make_folder(self.spark, f"{self.journal}/done")
        make_folder(self.spark, f"{self.journal}/ready/{self.name}")

    def mark_done(self) -> None:
        make_folder(self.spark, f"{self.journal}/done/{self.name}")
