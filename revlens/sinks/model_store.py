"""Versioned models with one current version.

A version is written whole or not at all and never changes.  Each release adds a numbered entry
that names a version, and the last entry counts, so the current model changes in one step and
every earlier one can return.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.models import LowRatingModel
from revlens.sinks import files


class ModelStore:
    """Model versions and releases in one folder; version and release numbers start at 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _numbers(self, kind: str) -> list[int]:
        return sorted(int(name) for name in files.list_folder_names(self.spark, os.path.join(self.folder, kind)) if name.isdigit())

    def path(self, version: int, part: str = "") -> str:
        return os.path.join(self.folder, "versions", f"{version:06d}", part)

    def versions(self) -> list[int]:
        return self._numbers("versions")

    def add(self, model: LowRatingModel, training: DataFrame) -> int:
        """Keep a model bundle with its training data as the next version; the current version stays."""
        version = max(self.versions(), default=0) + 1

        def write(folder: str) -> None:
            model.save(os.path.join(folder, "model"))
            training.write.parquet(os.path.join(folder, "training"))
        files.publish_atomically(self.spark, write, self.path(version).rstrip("/"))
        return version

    def load(self, version: int | None = None) -> LowRatingModel:
        """The model of a version, by default the current one."""
        return LowRatingModel.load(self.spark, self.path(version or self.current(), "model"))

    def training(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(version, "training"))

    def releases(self) -> list[int]:
        """The released versions in order; the last one is current."""
        return [int(self.spark.read.text(os.path.join(self.folder, "releases", f"{n:06d}")).first()[0]) for n in self._numbers("releases")]

    def current(self) -> int:
        entries = self._numbers("releases")
        if not entries:
            raise LookupError(f"no model was released in {self.folder}")
        return int(self.spark.read.text(os.path.join(self.folder, "releases", f"{entries[-1]:06d}")).first()[0])

    def release(self, version: int) -> None:
        """Make a version the current one."""
        if version not in self.versions():
            raise LookupError(f"no version {version} in {self.folder}")
        entry = self.spark.createDataFrame([(str(version),)], "value string").coalesce(1)
        number = max(self._numbers("releases"), default=0) + 1
        files.publish_atomically(self.spark, entry.write.text, os.path.join(self.folder, "releases", f"{number:06d}"))

    def roll_back(self) -> int:
        """Return to the version that was current before the present one; gives its number."""
        released = self.releases()
        earlier = [version for version in released if version != released[-1]]
        if not earlier:
            raise LookupError("there is no earlier release to return to")
        self.release(earlier[-1])
        return earlier[-1]
