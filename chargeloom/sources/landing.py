"""File discovery for a landing folder and its subfolders, supporting arbitrary file names."""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeloom.functions.file_names import CSV_FILES, base_name, name_matches
from chargeloom.scaling.checkpoints import checkpoint, checkpoint_with_metrics
from chargeloom.scaling.joins import join_unique
from chargeloom.sources.deliveries import Deliveries
from chargeloom.sources.file_systems import list_under
from chargeloom.sources.hadoop import HadoopPath

# A function that filters the output of ``LandingFolder.list_files``.
FileFilter = Callable[[DataFrame], DataFrame]

GROUP_BYTES_SETTING = "spark.chargeloom.bytesPerCommit"
DEFAULT_GROUP_BYTES = 512 << 30


class LandingFolder:
    """A source of files whose names match ``patterns``. ``path`` is a folder or a single file.

    By default, ``landed_at`` is the file's modification time and ``file_id`` is a hash of its path,
    size and modification time, so a modified file counts as a new delivery. An optional delivery
    ``registry`` overrides these defaults. It is a table like ``landed_files``, joined on
    ``stored_as`` if it has that column and on ``folder/file_name`` otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        patterns: tuple[str, ...] = CSV_FILES,
        registry: DataFrame | None = None,
        recursive: bool = True,
    ) -> None:
        if not path:
            raise ValueError("The path of a landing folder or file is required.")
        location = HadoopPath(spark, path)
        if not location.exists():
            raise FileNotFoundError(f"There is no landing folder or file at {path}.")
        self.spark = spark
        self._patterns = patterns
        self._register = registry
        self._recursive = recursive
        full_path = str(location) if location.is_file() else f"{location}/"
        self.root, _, self._start = full_path.rpartition("/")

    def list_files(self) -> DataFrame:
        """Return one row of metadata per file, without opening any files.

        The columns are ``file_id``, ``folder``, ``file_name``, ``landed_at``, ``file_path``,
        ``stored_as`` (the path relative to ``root``), ``size_bytes`` and ``modified_at``.
        """
        return self.identify(self._entries(self.spark.range(1, numPartitions=1)))

    def read(self, *filters: FileFilter) -> Deliveries:
        """Read only the files that pass all ``filters``, without copying their contents."""
        return Deliveries.in_storage(
            checkpoint(apply_file_filters(self.list_files(), *filters))
        )

    def arrivals(self) -> DataFrame:
        """Return a stream of new or modified files, regardless of age. See ``identify``.

        Tasks list the folder in every micro-batch, and the state store deduplicates the results.
        """
        reader = self.spark.readStream.options(rowsPerBatch=1, numPartitions=1)
        return self._entries(reader.format("rate-micro-batch").load()).dropDuplicates()

    def identify(self, entries: DataFrame) -> DataFrame:
        """Add file metadata to a micro-batch of ``arrivals`` to match the ``list_files`` schema."""
        metadata = {
            "file_id": F.xxhash64("file_path", "size_bytes", "modified_at"),
            "folder": F.regexp_replace("stored_as", r"/?[^/]*\z", ""),
            "file_name": base_name("stored_as"),
            "landed_at": F.col("modified_at"),
        }
        files = entries.withColumn(
            "file_path", F.concat(F.lit(f"{self.root}/"), "stored_as")
        )
        if self._register is not None:
            files = join_unique(
                files, _select_registry_columns(self._register), ["stored_as"], "left"
            )
            metadata = {
                name: F.coalesce(name, default) for name, default in metadata.items()
            }
        return files.withColumns(metadata).select(
            *metadata, "file_path", *entries.columns
        )

    def _entries(self, trigger_df: DataFrame) -> DataFrame:
        paths = trigger_df.select(F.lit(self._start).alias("path"))
        files = list_under(self.root, paths, self._recursive).withColumnRenamed(
            "path", "stored_as"
        )
        return files.where(name_matches(base_name("stored_as"), self._patterns))


def apply_file_filters(files: DataFrame, *filters: FileFilter) -> DataFrame:
    """Apply ``filters`` to the file listing in order."""
    return reduce(lambda df, file_filter: file_filter(df), filters, files)


def iter_file_groups(
    files: DataFrame, files_per_group: int | None = None
) -> Iterator[Deliveries]:
    """Hash-partition ``files`` and yield groups of roughly ``bytesPerCommit`` bytes or less."""
    group_bytes = int(
        files.sparkSession.conf.get(GROUP_BYTES_SETTING, str(DEFAULT_GROUP_BYTES))
    )
    weight = F.least(F.col("size_bytes") / group_bytes, F.lit(1))
    weight = F.greatest(weight, F.lit(1 / (files_per_group or group_bytes)))
    listing, metrics = checkpoint_with_metrics(files, groups=F.ceil(F.sum(weight)))
    num_groups = metrics["groups"] or 0
    for group_id in range(num_groups):
        group_files = listing.where(
            F.pmod(F.xxhash64("file_id"), F.lit(num_groups)) == group_id
        )
        if num_groups == 1 or not group_files.isEmpty():
            yield Deliveries.in_storage(group_files)


def _select_registry_columns(registry: DataFrame) -> DataFrame:
    if "stored_as" not in registry.columns:
        registry = registry.withColumn(
            "stored_as", F.concat_ws("/", "folder", "file_name")
        )
    return registry.select("stored_as", "file_id", "folder", "file_name", "landed_at")
