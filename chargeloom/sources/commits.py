"""Atomic publishing of output using commit markers.

Each write goes to a new ``commit=<name>`` subfolder and becomes visible only once an empty marker
file with that name exists. Readers ignore uncommitted folders left by failed jobs. Nothing is
overwritten or deleted, so cleanup is left to the storage retention policy. Each output supports
only one writer at a time.
"""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chargeloom.sources.hadoop import HadoopPath


class CommitLog:
    """The commit markers for one output, stored in its ``_commits`` folder.

    The marker listing is loaded lazily and cached until ``refresh`` is called.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._markers = HadoopPath(spark, f"{folder}/_commits")
        self._names: list[str] | None = None

    def refresh(self) -> None:
        """Invalidate the cached listing to pick up commits from other sessions."""
        self._names = None

    def published(self) -> list[str]:
        """Return the names of the published commits, oldest first."""
        if self._names is None:
            self._names = self._markers.child_names()
        return self._names

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has been published."""
        return any(name.split(".")[1] == label for name in self.published())

    def begin(self, label: str = "write") -> str:
        """Return a new commit name: a sequence number, ``label`` and a unique attempt suffix."""
        commits = self.published()
        sequence_no = int(commits[-1].split(".")[0]) + 1 if commits else 1
        return f"{sequence_no:08d}.{label}.{uuid.uuid4().hex[:12]}"

    def publish(self, commit: str) -> None:
        """Create the marker for ``commit``, making its data visible to readers."""
        previous_commits = self.published()
        self._markers.create_child(commit)
        self._names = [*previous_commits, commit]


def commit_folder(folder: str, commit: str) -> str:
    """Return the path of the data folder for ``commit``."""
    return f"{folder}/commit={commit}"


def commit_label(commit: Column) -> Column:
    """Extract the label from a commit name."""
    return F.split_part(commit, F.lit("."), F.lit(2))
