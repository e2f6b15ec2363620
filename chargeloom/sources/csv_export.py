"""CSV exports that round-trip losslessly.

Nulls are written as empty fields and empty strings as two quotes. Leading and trailing whitespace,
quotes, backslashes and line breaks are preserved. A new export replaces the previous one only
after it has been fully written.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chargeloom.columns import quoted, string_schema
from chargeloom.sources.hadoop import HadoopPath
from chargeloom.sources.plain_files import get_current_output_path, replacing_output

# Gzip and multiline CSV files are not splittable, so keep each file small.
ROWS_PER_FILE = 1_000_000

_DIALECT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Append ``df`` to the folder ``path`` as CSV files, each with a header."""
    df.write.options(
        **_DIALECT,
        lineSep="\n",
        compression=compression,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path, mode="append")


def write_export(df: DataFrame, folder: str, compression: str = "none") -> str:
    """Publish ``df`` as the current export in ``folder`` and return the output path."""
    with replacing_output(df.sparkSession, folder) as staging_path:
        write_csv(df, staging_path, compression)
    return get_current_output_path(folder)


def read_export(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the current export in ``path``, or any CSV with a header, as string columns.

    Passing ``columns`` avoids an extra pass to read the column names from the header.
    """
    is_export = HadoopPath(spark, get_current_output_path(path)).exists()
    # Use a nullValue that matches no data, so only unquoted empty fields are read as null.
    reader = spark.read.options(**_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex)
    if is_export:
        reader = reader.option("lineSep", "\n")
    if columns:
        reader = reader.schema(string_schema(map(quoted, columns)))
    return reader.csv(get_current_output_path(path) if is_export else path)
