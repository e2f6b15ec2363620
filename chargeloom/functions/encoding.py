"""Character encoding checks for binary columns."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 decodes every byte to the code point with the same value.
LATIN_1 = "ISO-8859-1"


def is_utf8(data: Column) -> Column:
    """Return whether ``data`` is valid UTF-8."""
    return F.is_valid_utf8(data.cast("string"))


def has_bom(data: Column) -> Column:
    """Return whether ``data`` starts with the UTF-8 byte order mark."""
    return F.startswith(data, F.lit(codecs.BOM_UTF8))
