"""DuckDB reference SQL for the queries in ``upkeep`` that do not parse files."""

from chargeloom.columns import CHARGE_TABLE_COLUMNS
from chargeloom.plans.exports import FOCUS_CODES
from chargeloom.queries.common_sql import trimmed

COMPACTED_CHARGES = f"""
    SELECT {", ".join(CHARGE_TABLE_COLUMNS)}, loaded_at, count(*) AS copies
    FROM (
        SELECT * FROM staged_charges
        QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)
    )
    GROUP BY ALL"""

UNLOADED_FILES = f"""
    SELECT {trimmed("source_file")} AS source_file FROM hospital_metadata AS m
    WHERE m.source_file IS NOT NULL
      AND m.source_file NOT IN (SELECT source_file FROM staged_charges)"""

ARCHIVE_INDEX = """
    SELECT lower(split_part(file_path, '/', -1)) AS name_key, file_path, size_bytes,
           count(*) OVER (PARTITION BY name_key) - 1 AS skipped_paths
    FROM archive_files WHERE name_key LIKE '%.csv'
    QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY file_path) = 1"""

FILE_STATES = f"""
    SELECT lower({trimmed("name")}) AS name_key,
           count(*) FILTER (origin = 1) AS archive_paths,
           count(*) FILTER (origin = 2) AS deliveries,
           count(*) FILTER (origin = 3) AS metadata_rows,
           count(*) FILTER (origin = 4) AS charge_rows,
           CASE WHEN charge_rows > 0 AND metadata_rows > 0 THEN 'loaded'
                ELSE ['archive_only', 'waiting', 'logged_only', 'loaded_unlogged'][max(origin)]
           END AS state
    FROM (
        SELECT split_part(file_path, '/', -1) AS name, 1 AS origin FROM archive_files
        UNION ALL SELECT file_name, 2 FROM landed_files
        UNION ALL SELECT source_file, 3 FROM hospital_metadata
        UNION ALL SELECT source_file, 4 FROM staged_charges
    )
    WHERE name IS NOT NULL GROUP BY 1"""

EXPORTED_CHARGES = "SELECT description, code, code_type, payer_name FROM staged_charges"

EXPORTED_FOCUS_CODES = f"{EXPORTED_CHARGES} WHERE code IN {FOCUS_CODES}"
