"""An archive of delivered files, used to recover lost files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeloom.scaling.joins import join_unique, spread
from chargeloom.sources.file_systems import list_under
from chargeloom.sources.landing import LandingFolder


@dataclass(frozen=True)
class Archive:
    """An archive folder at ``root`` and its possibly stale file ``listing``.

    The listing contains each file's ``file_path``, ``size_bytes`` and ``stored_as`` (its path
    relative to ``root``).
    """

    root: str
    listing: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Archive":
        """Create an archive from the CSV files currently under ``path``."""
        folder = LandingFolder(spark, path)
        return cls(
            folder.root,
            folder.list_files().select("file_path", "size_bytes", "stored_as"),
        )

    @property
    def location(self) -> Column:
        """A column expression that resolves ``stored_as`` to a full path."""
        return F.concat(F.lit(f"{self.root}/"), "stored_as")

    def present(self, files: DataFrame) -> DataFrame:
        """Return the ``files`` that exist in the archive, with the columns ``read_lines`` needs.

        ``files`` must be unique on the join key, ``stored_as``.
        """
        paths = spread(files.selectExpr("stored_as AS path"), "path")
        existing = list_under(self.root, paths, recursive=False).withColumnRenamed(
            "path", "stored_as"
        )
        return join_unique(files, existing, ["stored_as"]).withColumn(
            "file_path", self.location
        )
