"""Numbered Parquet folders that become visible to readers only once committed.

Plain Parquet has no transactions. For crash recovery, a job writes each snapshot or batch to its own folder
and then adds a commit marker file; readers skip folders without a marker.
"""

import bisect
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from churnmill.sources import files

COMMIT_MARKER = "_complete.json"


@dataclass(frozen=True)
class NumberedFolders:
    """Partition folders named ``<path>/<label>=<number>``. Only one writer at a time is supported."""

    spark: SparkSession
    path: str
    label: str

    def folder(self, number: int | str) -> str:
        """Return the path of the folder with the given number."""
        return files.join(self.path, f"{self.label}={number}")

    def complete(self) -> list[int]:
        """Return the committed folder numbers in ascending order."""
        markers = files.glob(self.spark, files.join(self.folder("*"), COMMIT_MARKER))
        return sorted(
            _parse_folder_number(marker.removesuffix(f"/{COMMIT_MARKER}"))
            for marker in markers
        )

    def complete_from(self, start: int) -> range:
        """Return committed folder numbers from ``start`` without a directory listing. Assumes in-order commits with no gaps."""
        search_span = 1
        while self.is_complete(start + search_span - 1):
            search_span *= 2
        numbers = range(start, start + search_span - 1)
        return numbers[
            : bisect.bisect(
                numbers, False, key=lambda number: not self.is_complete(number)
            )
        ]

    def is_complete(self, number: int) -> bool:
        """Return whether a folder has a commit marker."""
        return files.exists(self.spark, files.join(self.folder(number), COMMIT_MARKER))

    def unused_number(self) -> int:
        """Return the next number after all existing folders, including uncommitted ones."""
        return (
            max(
                map(_parse_folder_number, files.glob(self.spark, self.folder("*"))),
                default=0,
            )
            + 1
        )

    def write(self, df: DataFrame, number: int) -> DataFrame:
        """Write ``df`` to a folder, overwriting any uncommitted output, and read it back."""
        if self.is_complete(number):
            raise FileExistsError(self.folder(number))
        df.write.parquet(self.folder(number), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.folder(number))

    def mark(self, number: int, schema: StructType, **metadata: object) -> None:
        """Write a folder's commit marker, recording its schema and any additional metadata."""
        marker_json = json.dumps({"schema": schema.jsonValue(), **metadata})
        files.create_text_atomically(
            self.spark, files.join(self.folder(number), COMMIT_MARKER), marker_json
        )

    def commit(self, df: DataFrame, number: int, **metadata: object) -> DataFrame:
        """Write ``df`` to a folder and add its commit marker."""
        written_df = self.write(df, number)
        self.mark(number, written_df.schema, **metadata)
        return written_df

    def facts(self, number: int) -> dict:
        """Return the metadata stored in a folder's commit marker."""
        return json.loads(
            files.read_text(self.spark, files.join(self.folder(number), COMMIT_MARKER))
        )

    def read(self, numbers: Sequence[int], numbered: bool = False) -> DataFrame:
        """Read the given committed folders. If ``numbered``, keep the partition column named by ``label``."""
        if not numbers:
            raise FileNotFoundError(f"nothing complete has been written to {self.path}")
        schema = StructType.fromJson(self.facts(numbers[-1])["schema"]).add(
            self.label, LongType()
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self.folder, numbers))
        )
        return df if numbered else df.drop(self.label)


def _parse_folder_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])
