"""Checkpoint a job's intermediate results so that a restart does not recompute them."""

import hashlib
import json
import posixpath
import uuid
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from censario.storage import (
    exists,
    list_folder,
    make_folder,
    materialise,
    read_file,
    write_file,
)


class StepResult(NamedTuple):
    """A step's output DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    totals: dict[str, Any]


@dataclass(frozen=True)
class Checkpoint:
    """Track a job's completed steps with manifests under ``folder``.

    The data itself is stored in the shared folder. Each attempt writes its own manifest and creates
    a ready marker last, so partial output from a killed attempt is ignored and cannot block a retry.
    """

    spark: SparkSession
    folder: str

    def of_inputs(self, *inputs: Any) -> Self:
        """Return a nested checkpoint keyed by a hash of ``inputs``."""
        digest = hashlib.sha256(json.dumps(inputs).encode()).hexdigest()
        return replace(self, folder=f"{self.folder}/{digest}")

    def find(self, step: str) -> StepResult | None:
        """Return the result of ``step`` saved by an earlier attempt, or None if there is none."""
        ready_dir = f"{self.folder}/{step}/ready"
        attempt_ids = (
            list_folder(self.spark, ready_dir) if exists(self.spark, ready_dir) else []
        )
        return next(
            (result for name in attempt_ids if (result := self._read(step, name))), None
        )

    def save(
        self, step: str, df: DataFrame, observation: Observation | None = None
    ) -> StepResult:
        """Materialise ``df`` and record it with the metrics of its attached ``observation``."""
        saved_df = materialise(df, step)
        name = uuid.uuid4().hex
        files = saved_df.inputFiles()
        manifest = {
            # Spark writes one file even for an empty DataFrame.
            "path": unquote(posixpath.dirname(files[0])),
            "n_files": len(files),
            "schema": saved_df.schema.jsonValue(),
            "totals": observation.get if observation else {},
        }
        write_file(
            self.spark,
            f"{self.folder}/{step}/{name}.json",
            json.dumps(manifest).encode(),
        )
        make_folder(self.spark, f"{self.folder}/{step}/ready/{name}")
        return StepResult(saved_df, manifest["totals"])

    def _read(self, step: str, name: str) -> StepResult | None:
        """Load the result of one attempt, or return None if any of its files have expired."""
        manifest_path = f"{self.folder}/{step}/{name}.json"
        if not exists(self.spark, manifest_path):
            return None
        manifest = json.loads(read_file(self.spark, manifest_path))
        if not exists(self.spark, manifest["path"]):
            return None
        df = self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            manifest["path"]
        )
        return (
            StepResult(df, manifest["totals"])
            if len(df.inputFiles()) == manifest["n_files"]
            else None
        )
