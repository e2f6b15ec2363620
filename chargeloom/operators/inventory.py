"""Compute the sizes of delivered files and detect byte-identical duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.scaling.checkpoints import Measured, checkpoint, checkpoint_and_measure
from chargeloom.scaling.joins import join_lookup, join_unique
from chargeloom.scaling.numbering import with_row_number
from chargeloom.sources.deliveries import Deliveries

_LINE_TOTALS = ["line_count", "size_bytes", "line_hash"]
_CONTENT = [*_LINE_TOTALS, "fingerprint"]

_DIGEST_DIGITS = 64
_DIGITS_PER_LONG = 16


def build_inventory(deliveries: Deliveries) -> DataFrame:
    """Return each file's path, extension, size and ``same_as``, the lowest ID with the same bytes.

    An order-independent aggregate rules out most files as duplicates. Only the remaining candidates
    have their lines numbered to compute an order-sensitive 256-bit fingerprint.
    """
    files = deliveries.files.select(
        "file_id",
        F.concat_ws("/", "folder", "file_name").alias("file_path"),
        F.lower(F.substring_index("file_name", ".", -1)).alias("extension"),
    )
    totals = deliveries.lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.sum(F.length("line_bytes") + 1).alias("size_bytes"),
        F.bit_xor(F.xxhash64("line_bytes")).alias("line_hash"),
    )
    stats = checkpoint(join_unique(files, totals, ["file_id"], "left").fillna(0))

    candidates = join_lookup(
        stats, _find_duplicate_keys(stats, _LINE_TOTALS), _LINE_TOTALS, "left_semi"
    )
    candidate_lines = join_lookup(
        deliveries.lines,
        checkpoint_and_measure(candidates.select("file_id")),
        ["file_id"],
    )
    fingerprinted = checkpoint(
        join_unique(stats, _fingerprints(candidate_lines), ["file_id"], "left").fillna(
            ""
        )
    )
    return join_lookup(
        fingerprinted, _find_duplicate_keys(fingerprinted, _CONTENT), _CONTENT, "left"
    ).select(
        *files.columns,
        "line_count",
        "size_bytes",
        F.coalesce("first_id", "file_id").alias("same_as"),
    )


def _find_duplicate_keys(files: DataFrame, keys: list[str]) -> Measured:
    """Return ``keys`` values shared by multiple files, with the lowest file ID as ``first_id``."""
    key_counts = files.groupBy(*keys).agg(
        F.min("file_id").alias("first_id"), F.count("*").alias("files")
    )
    return checkpoint_and_measure(key_counts.where("files > 1"))


def _fingerprints(lines: DataFrame) -> DataFrame:
    """Fingerprint each file by hashing every line with its position and XORing the hashes."""
    digests = lines.select(
        "file_id", "line_no", F.sha2("line_bytes", 256).alias("digest")
    )
    hash_parts = (
        F.hex(F.bit_xor(F.xxhash64(F.substring("placed", start, _DIGITS_PER_LONG))))
        for start in range(1, _DIGEST_DIGITS, _DIGITS_PER_LONG)
    )
    return (
        with_row_number(digests, ["file_id"], ["line_no"], "place")
        .withColumn("placed", F.sha2(F.concat("digest", "place"), 256))
        .groupBy("file_id")
        .agg(F.concat_ws("-", *hash_parts).alias("fingerprint"))
    )
