"""Extract the main text of web pages by comparing each page with others from the same host."""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chargeloom.llm.batches import compress_bytes, decompressed, make_text_udf
from chargeloom.llm.boilerplate import (
    ExtractionResult,
    PageGroup,
    SlotVotes,
    extract_packed_articles,
)
from chargeloom.llm.html_blocks import parse_blocks
from chargeloom.llm.packed_pages import packed_page
from chargeloom.llm.rows import sanitize_text, with_struct_fields
from chargeloom.llm.run_tallies import (
    SHARD_COLUMNS,
    shard_ngram_counts,
    read_ngram_counts,
    sum_ngram_counts,
)
from chargeloom.llm.suffix_array import NgramCounts
from chargeloom.scaling.checkpoints import (
    checkpoint,
    checkpoint_partitioned,
    checkpoint_and_measure,
)
from chargeloom.scaling.joins import join_lookup, spread

_EXTRACT_FIELDS = "text STRING, n_repeated_blocks BIGINT, n_other_blocks BIGINT"
_PACKED_GROUP_TYPE = pa.struct({"pages": pa.binary(), "digests": pa.list_(pa.binary())})

# Rounding small pages up to this size also bounds the number of pages per group.
_MIN_PAGE_BYTES = 1024

# Base hash prefix length. With one extra bit each time the group count doubles, this is enough to
# distinguish most n-grams.
_PREFIX_BITS = 25


def extract_main_text(
    pages: DataFrame, repeat_tokens: int = 8, group_bytes: int = 2 << 20
) -> DataFrame:
    """Extract article ``text`` and ``n_chars`` for each row of ``page_id``, ``url`` and ``html``.

    Text blocks are joined with newlines. Boilerplate is detected from n-grams of ``repeat_tokens``
    tokens (words and block markers) that recur on other pages of the host; see ``boilerplate``. A
    host with more than ``group_bytes`` of HTML is hash-partitioned into groups of about that size,
    each with its own suffix array. Counts are aggregated per host before blocks are classified, so
    the result does not depend on ``group_bytes``. Visible text is shuffled once; later shuffles
    move only counts.

    Also returns ``n_repeated_blocks`` (dropped as repeated) and ``n_other_blocks`` (dropped for
    their position or markup). Other input columns are dropped. Null or empty HTML yields empty
    text, malformed markup is parsed leniently, pages without a host are compared with one another,
    and duplicate rows each get the same result.
    """
    page_bytes = F.greatest(F.octet_length("html"), F.lit(_MIN_PAGE_BYTES))
    pages_with_host = pages.select(
        "page_id",
        "url",
        extract_host(F.col("url")).alias("host"),
        sanitize_text("html").alias("html"),
    ).withColumn("size", page_bytes)
    host_stats = checkpoint_and_measure(
        pages_with_host.groupBy("host").agg(
            F.sum("size").alias("size"), F.count("*").alias("count")
        ),
        html_bytes=F.zeroifnull(F.sum("size")),
    )
    n_groups = F.ceil(F.col("size") / group_bytes).alias("groups")
    large_hosts = checkpoint_and_measure(
        host_stats.frame.select("host", n_groups, "count").where("groups > 1")
    )

    def parse_pages(batch: pa.Array) -> list:
        return [
            [
                compress_bytes(packed_page(parse_blocks(html)))
                for html in batch.to_pylist()
            ]
        ]

    parse_udf = make_text_udf(parse_pages, "blocks BINARY")
    hashed_pages = pages_with_host.withColumn(
        "lot", F.xxhash64("page_id", "url", "html")
    )
    parsed_pages = with_struct_fields(hashed_pages, parse_udf("html")).drop("html")
    group_key = F.xxhash64("host", F.pmod("lot", "groups"))
    keyed_pages = join_lookup(
        parsed_pages, large_hosts, ["host"], "left", tallies=large_hosts.frame
    ).select("page_id", "url", "host", "groups", "blocks", group_key.alias("group"))
    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, {_EXTRACT_FIELDS}"
    repartition = partial(spread, size_bytes=host_stats.metrics["html_bytes"])

    pack_udf = F.arrow_udf(_pack_group, from_arrow_type(_PACKED_GROUP_TYPE))
    packed_groups = (
        repartition(keyed_pages, "group")
        .groupBy("group", "host", "groups")
        .agg(pack_udf("page_id", "url", "blocks").alias("packed"))
        .select("host", "group", "groups", "packed.*")
    )
    extract_single_group_hosts = partial(_extract_groups, repeat_tokens)
    if large_hosts.rows:
        checkpointed = checkpoint_partitioned(packed_groups)
        is_multi_group = F.isnotnull("groups") & (F.size("digests") > 0)
        multi_group_results = _extract_multi_group_hosts(
            checkpointed.where(is_multi_group), repeat_tokens, repartition, schema
        )
        results = (
            checkpointed.where(~is_multi_group)
            .mapInArrow(extract_single_group_hosts, schema)
            .union(multi_group_results)
        )
    else:
        results = packed_groups.mapInArrow(extract_single_group_hosts, schema)
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return results.select(
        "page_id", "url", "text", n_chars, *ExtractionResult._fields[1:]
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of ``url`` without ``www.``, or an empty string if there is none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), pattern, 1)


def _extract_multi_group_hosts(
    groups: DataFrame,
    repeat_tokens: int,
    repartition: Callable[..., DataFrame],
    schema: str,
) -> DataFrame:
    """Extract articles for multi-group hosts after aggregating n-gram counts, then slot votes.

    Most n-grams occur once, so an initial aggregation on short hash prefixes prunes them cheaply.
    ``groups`` is checkpointed with the partitioning produced by ``repartition``, so the aggregates
    are co-partitioned with it and the pages are never reshuffled.
    """

    def apply_per_group(
        func: Callable, output_schema: str, counts: DataFrame, side_input: DataFrame
    ) -> DataFrame:
        evidence = counts.unionByName(side_input, allowMissingColumns=True)
        inputs = groups.drop("digests"), repartition(evidence, "group")
        left, right = (df.groupBy("group") for df in inputs)
        return left.cogroup(right).applyInArrow(
            lambda row, group_evidence: func(repeat_tokens, row, group_evidence),
            output_schema,
        )

    # Duplicates of a page can land in several groups. Count it only in the one with the lowest key.
    page_digests = groups.select("host", "group", F.explode("digests").alias("page"))
    distinct_pages = checkpoint_and_measure(
        page_digests.groupBy("host", "page").agg(
            F.min("group").alias("home"), F.count("*").alias("count")
        )
    )
    multi_group_pages = checkpoint_and_measure(distinct_pages.frame.where("count > 1"))
    page_copies = join_lookup(
        page_digests,
        multi_group_pages,
        ["host", "page"],
        tallies=multi_group_pages.frame,
    )
    duplicates = checkpoint_and_measure(
        page_copies.where("home != group").select("group", "page")
    ).frame

    prefix_counts = groups.mapInArrow(
        partial(_count_prefixes, repeat_tokens), SHARD_COLUMNS
    )
    host_prefix_counts = checkpoint_and_measure(
        sum_ngram_counts(prefix_counts, repartition)
    ).frame
    ngram_counts = apply_per_group(
        _count_runs, SHARD_COLUMNS, host_prefix_counts, duplicates
    )
    host_ngram_counts = checkpoint_and_measure(
        sum_ngram_counts(ngram_counts, repartition)
    ).frame

    vote_fields = ", ".join(f"{name} BIGINT" for name in SlotVotes._fields)
    votes = apply_per_group(
        _count_votes,
        f"host STRING, group BIGINT, {vote_fields}",
        host_ngram_counts,
        duplicates,
    )
    host_votes = checkpoint(
        _aggregate_votes(checkpoint_and_measure(votes).frame, distinct_pages.frame)
    )
    return apply_per_group(_extract_with_votes, schema, host_ngram_counts, host_votes)


def _aggregate_votes(votes: DataFrame, distinct_pages: DataFrame) -> DataFrame:
    """Return host-level ``SlotVotes`` and the ``host_pages`` count for each slot of each group."""
    sum_exprs = (F.sum(name).alias(name) for name in SlotVotes._fields[1:])
    slot_totals = checkpoint_and_measure(
        votes.groupBy("host", "slot").agg(*sum_exprs, F.count("*").alias("count"))
    )
    host_page_counts = checkpoint_and_measure(
        distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    group_slots = votes.select("host", "group", "slot")
    with_totals = join_lookup(
        group_slots, slot_totals, ["host", "slot"], tallies=slot_totals.frame
    )
    with_page_counts = join_lookup(
        with_totals, host_page_counts, ["host"], tallies=slot_totals.frame
    )
    return with_page_counts.select("group", "host_pages", *SlotVotes._fields)


def _count_prefixes(repeat_tokens: int, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for row in _iter_single_rows(batches):
        hashes = PageGroup(
            _get_packed_pages(_unpack_group(row)), repeat_tokens
        ).run_hashes()
        bits = _get_prefix_bits(row)
        counts = NgramCounts(*np.unique(hashes >> 64 - bits, return_counts=True))
        yield pa.RecordBatch.from_pylist(
            list(shard_ngram_counts(counts, bits, **_get_group_key(row)))
        )


def _count_runs(repeat_tokens: int, row: pa.Table, evidence: pa.Table) -> pa.Table:
    prefixes = pa.array(read_ngram_counts(evidence).hashes)
    shards = []
    for weight, group in _iter_weighted_page_groups(repeat_tokens, row, evidence):
        hashes, counts = group.runs()
        may_recur = np.asarray(pc.is_in(hashes >> 64 - _get_prefix_bits(row), prefixes))
        ngram_counts = NgramCounts(hashes[may_recur], counts[may_recur] * weight)
        shards += shard_ngram_counts(ngram_counts, 64, **_get_group_key(row))
    return pa.Table.from_pylist(shards)


def _count_votes(repeat_tokens: int, row: pa.Table, evidence: pa.Table) -> pa.Table:
    host_ngram_counts = read_ngram_counts(evidence)
    tables = []
    for weight, group in _iter_weighted_page_groups(repeat_tokens, row, evidence):
        slots, *totals = group.votes(group.sharers(host_ngram_counts))
        tables.append(
            pa.table(
                [slots, *(total * weight for total in totals)], list(SlotVotes._fields)
            )
        )
    votes = pa.concat_tables(tables)
    key_columns = {
        name: pa.repeat(row[name][0], len(votes)) for name in ("host", "group")
    }
    return pa.table(key_columns | dict(zip(votes.column_names, votes.columns)))


def _extract_with_votes(
    repeat_tokens: int, row: pa.Table, evidence: pa.Table
) -> pa.Table:
    rows = _unpack_group(row)
    pages = _get_packed_pages(rows)
    group = PageGroup(pages, repeat_tokens)
    host_votes = (
        evidence.select(["host_pages", *SlotVotes._fields]).drop_null().sort_by("slot")
    )
    host_page_counts, *vote_columns = (
        column.to_numpy() for column in host_votes.columns
    )
    results = group.extracts(
        group.sharers(read_ngram_counts(evidence)),
        SlotVotes(*vote_columns),
        host_page_counts[0],
    )
    return pa.table(
        _build_result_columns(
            rows, [results.get(page, ExtractionResult("", 0, 0)) for page in pages]
        )
    )


def _iter_weighted_page_groups(
    repeat_tokens: int, row: pa.Table, evidence: pa.Table
) -> Iterator[tuple[int, PageGroup]]:
    """Yield ``(weight, PageGroup)`` pairs for the group's non-empty pages.

    Pages counted in this group have weight 1. Duplicates counted in another group have weight 0,
    so they receive the host totals without contributing to them.
    """
    rows = _unpack_group(row)
    duplicate_digests = set(evidence["page"].drop_null().to_pylist())
    pages = _get_packed_pages(rows)
    page_weights = [
        not duplicate_digests or _digest(page) not in duplicate_digests
        for page in pages
    ]
    for weight in (0, 1):
        if selected_pages := [
            page
            for page, page_weight in zip(pages, page_weights)
            if page and page_weight == weight
        ]:
            yield weight, PageGroup(selected_pages, repeat_tokens)


def _extract_groups(repeat_tokens: int, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for rows in map(_unpack_group, _iter_single_rows(batches)):
        yield pa.record_batch(
            _build_result_columns(
                rows, extract_packed_articles(_get_packed_pages(rows), repeat_tokens)
            )
        )


def _pack_group(page_ids: pa.Array, urls: pa.Array, pages: pa.Array) -> pa.Scalar:
    """Serialize a group as compressed ``pages`` plus the ``digests`` of its non-empty pages."""
    blocks = list(map(decompressed, pages.to_pylist()))
    rows = pa.record_batch({"page_id": page_ids, "url": urls, "blocks": blocks})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_batch(rows)
    digests = sorted(map(_digest, set(blocks) - {packed_page([])}))
    return pa.scalar((compress_bytes(sink.getvalue()), digests), _PACKED_GROUP_TYPE)


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _unpack_group(row: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    return pa.ipc.open_stream(decompressed(row["pages"][0].as_py())).read_next_batch()


def _get_group_key(row: pa.Table | pa.RecordBatch) -> dict:
    return row.select(["host", "group", "groups"]).to_pylist()[0]


def _get_prefix_bits(row: pa.Table | pa.RecordBatch) -> int:
    return min(_PREFIX_BITS + row["groups"][0].as_py().bit_length(), 64)


def _digest(blocks: bytes) -> bytes:
    return hashlib.sha256(blocks).digest()[:16]


def _get_packed_pages(rows: pa.RecordBatch) -> list[bytes]:
    return rows["blocks"].to_pylist()


def _build_result_columns(
    rows: pa.RecordBatch, results: list[ExtractionResult]
) -> dict:
    result_columns = dict(zip(ExtractionResult._fields, zip(*results)))
    return {"page_id": rows["page_id"], "url": rows["url"], **result_columns}
