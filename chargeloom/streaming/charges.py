"""Tables maintained incrementally from a stream of charges.

No watermarks are used, because rows can arrive weeks late and must still be counted. Aggregation
state is one row per payer spelling or per file and day. Each micro-batch upserts the new totals for
its changed keys, so its cost depends only on its own size and replays do not double-count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargeloom.analytics.amounts import with_valid_amounts
from chargeloom.columns import CHARGE_TABLE_COLUMNS
from chargeloom.functions.dates import utc_date
from chargeloom.payers.dictionary import PayerDictionary
from chargeloom.payers.matching import match_spellings
from chargeloom.sources.warehouse import KeyedTable, Warehouse
from chargeloom.streaming.runner import start_foreach_batch, build_stream_writer

_PAYER_NAME_COLUMNS = (
    "payer_name STRING, payer_canonical STRING, match_score INT, charge_rows BIGINT,"
    " first_loaded_at TIMESTAMP, last_loaded_at TIMESTAMP"
)
_VOLUME_COLUMNS = (
    "load_date DATE, source_file STRING, charge_rows BIGINT, rows_without_payer BIGINT,"
    " priced_rows BIGINT"
)


def start_spelling_table(
    charges: DataFrame,
    dictionary: PayerDictionary,
    warehouse: Warehouse,
    table: str = "payer_spellings",
    watch: bool = False,
) -> StreamingQuery:
    """Maintain each spelling's canonical payer, row count and first/last load time in ``table``."""
    spellings_table = KeyedTable(warehouse, table, _PAYER_NAME_COLUMNS, ["payer_name"])
    spelling_stats = (
        charges.where("payer_name IS NOT NULL")
        .groupBy("payer_name")
        .agg(
            F.count("*").alias("charge_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        spellings_table.update(match_spellings(batch_df, dictionary))

    return start_foreach_batch(
        spelling_stats, spellings_table.folder, process_batch, watch
    )


def start_load_volume(
    charges: DataFrame,
    warehouse: Warehouse,
    table: str = "load_volume",
    watch: bool = False,
) -> StreamingQuery:
    """Maintain counts of rows, null-payer rows, priced rows and files per UTC day in ``table``."""
    # Streaming does not support distinct counts, so aggregate per file and roll up in a view.
    per_file_name = f"{table}_by_file"
    volume_table = KeyedTable(
        warehouse, per_file_name, _VOLUME_COLUMNS, ["load_date", "source_file"]
    )
    count_exprs = {
        "charge_rows": F.count("*"),
        "rows_without_payer": F.count_if(F.isnull("payer_name")),
        "priced_rows": F.count("price"),
    }
    counts_by_file = (
        with_valid_amounts(charges, "price")
        .groupBy(utc_date("loaded_at").alias("load_date"), "source_file")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    sums_sql = ", ".join(f"sum({name}) AS {name}" for name in count_exprs)
    warehouse.create_view(
        table,
        f"""SELECT load_date, {sums_sql}, count(*) AS file_count
            FROM {warehouse.full_name(per_file_name)} GROUP BY load_date""",
    )
    return start_foreach_batch(
        counts_by_file, volume_table.folder, volume_table.update, watch
    )


def start_distinct_charges(
    charges: DataFrame,
    warehouse: Warehouse,
    table: str = "distinct_charges",
    watch: bool = False,
) -> StreamingQuery:
    """Deduplicate charges on their string columns and append them to ``table``.

    Duplicates can arrive arbitrarily late, so state is never evicted. It stores a 32-byte digest
    per distinct charge rather than the column values.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*CHARGE_TABLE_COLUMNS)), 256)).alias(
        "digest"
    )
    deduplicated = charges.select(*CHARGE_TABLE_COLUMNS, digest).dropDuplicates(
        ["digest"]
    )
    folder = warehouse.folder(table)
    return build_stream_writer(deduplicated.drop("digest"), folder, watch).toTable(
        warehouse.full_name(table), format="parquet", path=folder
    )
