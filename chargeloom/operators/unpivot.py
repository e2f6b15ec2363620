"""Unpivot files with varying code and payer columns into long-format charges.

Each header is converted once into a column map: structs holding the cell index of each field. The
map is attached to the file's rows, so two ``explode`` calls replace one ``unpivot`` per distinct
header. A single query plan therefore handles any number of layouts without an extra shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.columns import (
    AMOUNT_COLUMNS,
    CHARGE_COLUMNS,
    CODE_FIELDS,
    PAYER_MEASURES,
)
from chargeloom.functions.payer_names import extract_payer_prefix
from chargeloom.functions.text import clean, trim, strip_number_formatting
from chargeloom.operators.headers import standard_charge_fields
from chargeloom.operators.records import outline_files
from chargeloom.operators.repair import data_rows
from chargeloom.scaling.checkpoints import checkpoint
from chargeloom.scaling.joins import join_unique
from chargeloom.session import run_concurrently

LOADED_CODE_TYPE = "CPT"

_PAYER_FIELDS = ("payer_name", "plan_name", *PAYER_MEASURES)
_SERVICE_FIELDS = [
    name for name in CHARGE_COLUMNS if name not in CODE_FIELDS + _PAYER_FIELDS
]
_STANDARD_CHARGES = [
    name for name in CHARGE_COLUMNS if name.startswith("standard_charge")
]


def split_payer_texts(fields: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Split each distinct payer header text into payer and plan names, with its file count."""
    payer_texts = (
        fields.where(_group_kind() == "payer")
        .groupBy(F.col("group_key").alias("payer_text"))
        .agg(F.count_distinct("file_id").alias("file_count"))
    )
    return _with_payer_and_plan(payer_texts, "payer_text", prefixes).selectExpr(
        "payer_text", "payer AS payer_name", "plan AS plan_name", "file_count"
    )


def transform_mapped_rows(
    transform: Callable[[DataFrame], DataFrame],
    lines: DataFrame,
    files: DataFrame,
    prefixes: Sequence[str],
    map_fields: Callable[[DataFrame], DataFrame] = standard_charge_fields,
) -> DataFrame:
    """Apply ``transform`` to the cleaned data rows, with column maps built from ``map_fields``."""
    outline, mapped_files = run_concurrently(
        lines.sparkSession,
        [
            lambda: outline_files(lines, files),
            lambda: checkpoint(_with_column_maps(files, map_fields(files), prefixes)),
        ],
    )
    return outline.compute(
        lambda blocks: transform(data_rows(blocks, mapped_files, cleaned=True))
    )


def unpivot_codes(rows: DataFrame) -> DataFrame:
    """Unpivot the code columns to one row per data row and code family."""
    return _explode_code_families(rows).select(
        "file_id", "row_no", _group_name("family"), *CODE_FIELDS
    )


def unpivot_payers(rows: DataFrame) -> DataFrame:
    """Unpivot the payer columns to one row per data row and payer header text."""
    payer_text = _group_name("payer").alias("payer_text")
    return _explode_payers(rows).select("file_id", "row_no", payer_text, *_PAYER_FIELDS)


def tall_charges(rows: DataFrame) -> DataFrame:
    """Return one charge per data row, code family and payer, with file name, id and landing time.

    Only CPT codes with at least one standard charge are kept. Other codes are filtered out before
    exploding payers to limit row fan-out.
    """
    services = _explode_code_families(rows).where(_has_loaded_code_type())
    services = _strip_amount_formatting(
        _with_cells(services, "ungrouped", _SERVICE_FIELDS), _SERVICE_FIELDS
    )
    charges = _strip_amount_formatting(_explode_payers(services), PAYER_MEASURES).where(
        _has_charge()
    )
    source_file = F.col("file_name").alias("source_file")
    return charges.select(*CHARGE_COLUMNS, source_file, "file_id", "landed_at")


def count_drops(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Count the unpivoted rows that ``tall_charges`` keeps and drops, by file and drop reason."""
    services = _strip_amount_formatting(
        _with_cells(rows, "ungrouped", _SERVICE_FIELDS), _SERVICE_FIELDS
    )
    unpivoted = _strip_amount_formatting(
        _explode_payers(_explode_code_families(services)), PAYER_MEASURES
    )
    is_first = (F.col("family_place") == 0) & (F.col("payer_place") == 0)
    no_code = F.isnull(F.coalesce(*CODE_FIELDS))
    is_cpt = _has_loaded_code_type()
    has_charge = _has_charge()
    counts = unpivoted.groupBy("file_id").agg(
        F.count_if(is_first).alias("data_rows"),
        F.count("*").alias("unpivoted_rows"),
        F.count_if(no_code).alias("no_code"),
        F.count_if(~no_code & ~is_cpt).alias("not_cpt"),
        F.count_if(is_cpt & ~has_charge).alias("no_charge"),
        F.count_if(is_cpt & has_charge).alias("loaded_rows"),
    )
    return join_unique(files.select("file_id"), counts, ["file_id"], "left").fillna(0)


def count_code_types(rows: DataFrame) -> DataFrame:
    """Count occurrences and files for each ``code_type`` spelling, and classify it.

    ``verdict`` is 'loaded', 'near_miss' (a variant spelling of the loaded type) or 'other'.
    """
    normalized_type = F.upper(F.regexp_replace("code_type", "[^A-Za-z]+", ""))
    category = (
        F.when(_has_loaded_code_type(), "loaded")
        .when(normalized_type.contains(LOADED_CODE_TYPE), "near_miss")
        .otherwise("other")
    )
    return (
        _explode_code_families(rows)
        .where("code_type IS NOT NULL")
        .groupBy("code_type")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("file_id").alias("file_count"),
        )
        .withColumn("verdict", category)
    )


def _with_column_maps(
    files: DataFrame, fields: DataFrame, prefixes: Sequence[str]
) -> DataFrame:
    """Add ``ungrouped``, ``families`` and ``payers``: column groups with each field's cell index.

    A file without numbered code columns uses its ungrouped columns as its only family. Likewise,
    a file without payer columns gets a single payer group, whose name is read from each row.
    """
    groups = (
        fields.groupBy("file_id", "group_key", _group_kind().alias("kind"))
        .pivot("charge_field", list(CHARGE_COLUMNS))
        .agg(F.min(F.col("column_no") - 1))
    )
    header_name_cols = (
        clean(name).alias(f"stated_{name}") for name in ("payer", "plan")
    )
    group_struct = F.struct("group_key", *header_name_cols, *CHARGE_COLUMNS)

    def collect_groups(kind: str) -> Column:
        return F.collect_list(F.when(F.col("kind") == kind, F.col("group")))

    column_maps = (
        _with_payer_and_plan(groups, "group_key", prefixes)
        .withColumn("group", group_struct)
        .groupBy("file_id")
        .agg(
            F.get(collect_groups("ungrouped"), 0).alias("ungrouped"),
            collect_groups("family").alias("families"),
            collect_groups("payer").alias("payers"),
        )
    )
    groups_with_fallback = {
        name: F.when(F.size(name) > 0, F.col(name)).otherwise(F.array("ungrouped"))
        for name in ("families", "payers")
    }
    return join_unique(files, column_maps, ["file_id"], "left").withColumns(
        groups_with_fallback
    )


def _group_kind() -> Column:
    is_code = F.col("charge_field").isin(*CODE_FIELDS)
    return (
        F.when(F.isnull("group_key"), "ungrouped")
        .when(is_code, "family")
        .otherwise("payer")
    )


def _with_payer_and_plan(
    rows: DataFrame, text_col: str, prefixes: Sequence[str]
) -> DataFrame:
    """Split ``text_col`` into trimmed ``payer`` and ``plan`` columns, each null if empty."""
    parts = {
        "payer": F.col("stretch"),
        "plan": F.substr(text_col, F.length("stretch") + 1),
    }
    return rows.withColumn(
        "stretch", extract_payer_prefix(text_col, prefixes)
    ).withColumns(
        {name: F.nullif(trim(part), F.lit("")) for name, part in parts.items()}
    )


def _explode_code_families(rows: DataFrame) -> DataFrame:
    families = rows.select(
        "*", F.posexplode("families").alias("family_place", "family")
    )
    return _with_cells(families, "family", CODE_FIELDS)


def _explode_payers(rows: DataFrame) -> DataFrame:
    payers = rows.select("*", F.posexplode("payers").alias("payer_place", "payer"))
    return _with_cells(payers, "payer", _PAYER_FIELDS).withColumns(
        {
            "payer_name": F.coalesce("payer.stated_payer", "payer_name"),
            "plan_name": F.coalesce("payer.stated_plan", "plan_name"),
        }
    )


def _with_cells(rows: DataFrame, group_col: str, fields: Sequence[str]) -> DataFrame:
    """Add a column per field, read from ``cells`` at the index stored in ``group_col``."""
    return rows.withColumns(
        {field: F.get("cells", f"{group_col}.{field}") for field in fields}
    )


def _strip_amount_formatting(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Strip commas and percent signs from the amount columns in ``fields`` and re-clean them."""

    def strip_formatting(value: Column) -> Column:
        has_formatting = value.contains(",") | value.contains("%")
        return F.when(has_formatting, clean(strip_number_formatting(value))).otherwise(
            value
        )

    amount_cols = (name for name in fields if name in AMOUNT_COLUMNS.values())
    return rows.withColumns(
        {name: strip_formatting(F.col(name)) for name in amount_cols}
    )


def _group_name(group_col: str) -> Column:
    return F.coalesce(f"{group_col}.group_key", F.lit("")).alias(group_col)


def _has_loaded_code_type() -> Column:
    return F.col("code_type").eqNullSafe(LOADED_CODE_TYPE)


def _has_charge() -> Column:
    return F.isnotnull(F.coalesce(*_STANDARD_CHARGES))
