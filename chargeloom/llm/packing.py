"""Pack tokenized documents into fixed-length training sequences with little padding.

``split_into_pieces`` tokenizes, ``assign_pieces_to_sequences`` assigns each piece a sequence and
offset, and ``build_sequences`` concatenates the token ids. Only the histogram of piece lengths is
collected to the driver.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeloom.llm.batches import Ragged, ragged_arange, iter_text_slices
from chargeloom.llm.packing_plan import PackingPattern, plan_sequences
from chargeloom.llm.rows import sanitize_text
from chargeloom.llm.tokens import ID_TYPE, Encoder
from chargeloom.scaling.checkpoints import checkpoint
from chargeloom.session import create_local_df, get_shuffle_partitions

CONTEXT_LENGTH = 1024

_PIECE_FIELDS = "start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
_SLOT_FIELDS = (
    "length BIGINT, first_rank BIGINT, end_rank BIGINT, in_a_row BIGINT, "
    "first_sequence BIGINT, first_offset BIGINT"
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = CONTEXT_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the ids into full windows and a remainder.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32 values); other columns are dropped. A null or
    empty text yields one piece containing only ``eos_id``, duplicate rows are packed once per
    occurrence, and a null ``doc_id`` stays null.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                ids = encoder.encode(batch["text"][row_slice]).ids
                flat_ids = np.insert(ids.values, ids.bounds[1:], eos_id)
                ids_with_eos = Ragged.from_sizes(flat_ids, ids.sizes + 1)
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], ids_with_eos, window
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_PIECE_FIELDS}"
    return docs.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        tokenize_and_split, schema
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it; both are zero-based and gapless.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` between 1 and ``window``. Other
    columns are passed through, so drop the ids if only the assignments are needed. Pieces of equal
    length fill their slots in an order determined by their content, regardless of partitioning.
    """
    spark = pieces.sparkSession
    salt = F.pmod(F.xxhash64(F.struct("*")), F.lit(get_shuffle_partitions(spark)))
    salted_pieces = checkpoint(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"), "length", salt.alias("lane")
        )
    )
    piece_counts = checkpoint(salted_pieces.groupBy("length", "lane").count())
    slots = create_local_df(
        spark,
        _slots(plan_sequences(_length_histogram(piece_counts, window))),
        _SLOT_FIELDS,
    )
    return (
        _rank_within_length(salted_pieces, piece_counts)
        .join(F.broadcast(slots), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV in_a_row AS sequence_id",
            "first_offset + (rank - first_rank) % in_a_row * length AS offset",
        )
    )


def build_sequences(
    assigned_pieces: DataFrame, window: int = CONTEXT_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` padded to ``window`` and ``pieces`` metadata."""
    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    sorted_pieces = F.sort_array(F.collect_list(piece))
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids))
    padding = np.array([padding_id], ID_TYPE).tobytes()
    return sequences.select(
        "sequence_id",
        F.rpad(ids, window * ID_TYPE.itemsize, F.lit(padding)).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return the piece assignments for ``docs``, with an ``ids_crc32`` checksum instead of ids."""
    pieces = split_into_pieces(docs, tokenizer_path, window)
    checksum = F.crc32("ids").alias("ids_crc32")
    return assign_pieces_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"), window
    )


def _build_piece_batch(doc_ids: pa.Array, ids: Ragged, window: int) -> pa.RecordBatch:
    piece_counts = -(-ids.sizes // window)
    doc_indices = np.repeat(np.arange(len(ids)), piece_counts)
    starts = ragged_arange(piece_counts) * window
    pieces = Ragged(
        ids.values, np.append(ids.bounds[doc_indices] + starts, len(ids.values))
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": pieces.sizes,
            "doc_tokens": ids.sizes[doc_indices],
            "ids": pieces.to_binary().cast(pa.binary()),
        }
    )


def _length_histogram(piece_counts: DataFrame, window: int) -> np.ndarray:
    valid_length = F.when(F.col("length").between(1, window), F.col("length"))
    counts = dict(piece_counts.groupBy(valid_length).sum("count").collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces are not 1 to {window} tokens long.")
    return np.array([counts.get(length, 0) for length in range(window + 1)])


def _rank_within_length(salted_pieces: DataFrame, piece_counts: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, in parallel across salt buckets (``lane``)."""
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    rank_offsets = piece_counts.select(
        "length", "lane", (running_total - F.col("count")).alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "piece.doc_id", F.xxhash64("piece")
    )
    return salted_pieces.join(
        rank_offsets.hint("shuffle_hash"), ["length", "lane"]
    ).select(
        "piece",
        "length",
        (F.col("earlier") + F.row_number().over(bucket_window) - 1).alias("rank"),
    )


def _slots(patterns: list[PackingPattern]) -> Iterator[tuple]:
    """Yield the range of piece ranks assigned to each run of equal lengths in each pattern."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, run in groupby(lengths):
            run_size = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += run_size * repeats
            yield length, first_rank, next_rank[
                length
            ], run_size, first_sequence, offset
            offset += run_size * length
        first_sequence += repeats
