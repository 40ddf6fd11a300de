"""CSV extracts for the dashboard tool.

RFC 4180 quoting (a quote inside a field is doubled), a header row, UTF-8,
and no trimming of white space, so city names with commas, quotes, trailing
spaces or non-Latin letters come back unchanged. A NULL is an empty field and
an empty string is a quoted empty field. Doubles are written in their
shortest round-trip form and read back exactly.

An extract folder holds numbered versions. The newest one whose write has
committed (it has a ``_SUCCESS`` file) is the extract; it replaces all earlier
ones at once, so a reader never sees two of them mixed. Earlier versions stay until
whoever owns the folder removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteoloom.sources.publish import committed_folders

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    "multiLine": "true",
}

# Reading takes a value for absent fields that no text has; by default a quoted empty field would be NULL too.
#: A file with line breaks inside fields is read by one task, so no file may grow with the table.
ROWS_PER_FILE = 500_000

READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0000", "emptyValue": ""}


def export_extract(df: DataFrame, folder: str, schema: T.StructType) -> DataFrame:
    """Replace the extract in ``folder`` by ``df`` and return it read back with ``schema``."""
    versions = committed_folders(df.sparkSession, f"{folder}/extract-*")
    number = int(versions[-1].rsplit("/", 1)[1].split("-")[1]) + 1 if versions else 1
    df.select(*schema.names).write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(f"{folder}/extract-{number:010d}-{uuid.uuid4().hex}")
    return read_extract(df.sparkSession, folder, schema)


def read_extract(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The current extract in ``folder``."""
    versions = committed_folders(spark, f"{folder}/extract-*")
    if not versions:
        raise FileNotFoundError(f"no extract in {folder}")
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(versions[-1])
