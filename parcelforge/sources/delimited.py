"""Comma- and tab-separated files that read back exactly what was written.

Spark's CSV defaults trim values when writing and read both empty text and a missing value
as null.  These options keep leading and trailing white space, quote with doubled quotes,
and tell empty text (written as "") from null (written as nothing) on the way back.  Types
always come from a declared schema; nothing is inferred, so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# On read, an unquoted empty field is returned as this token and then turned into null,
# while a quoted empty field stays empty text.  Data cells equal to it also read as null.
_NULL_TOKEN = "\u0000"

COMMA, TAB = ",", "\t"

# Files with cells that span lines are read whole, so a writer starts a new file after this many rows.
FILE_ROWS = 500_000


def write_delimited(df: DataFrame, path: str, sep: str = COMMA, mode: str = "errorifexists") -> None:
    """Write `df` with a header line; each task writes files of up to `FILE_ROWS` rows."""
    df.write.mode(mode).options(**_COMMON, sep=sep, maxRecordsPerFile=FILE_ROWS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = COMMA,
                   cells_span_lines: bool = True) -> DataFrame:
    """Read files written by `write_delimited` with a declared schema.

    The header must name the schema's columns (checked), a malformed line is an error, and
    quoted cells may span lines, as mailing labels do.  Each file is then read by one task; with
    `cells_span_lines=False`, for files that have no such cell, several tasks share a large file.
    """
    return (spark.read.schema(schema)
            .options(**_COMMON, sep=sep, multiLine=cells_span_lines, nullValue=_NULL_TOKEN, mode="FAILFAST",
                     enforceSchema=False)
            .csv(path))


def read_headed(spark: SparkSession, path: str, sep: str = COMMA) -> DataFrame:
    """Read files with a header as text columns named by it, leaving out columns without a name.

    Tools that write a row index put it into such a column.
    """
    rows = spark.read.options(**_COMMON, sep=sep, multiLine=True, nullValue=_NULL_TOKEN, mode="FAILFAST").csv(path)
    return rows.select(*[F.col(f"`{c}`") for i, c in enumerate(rows.columns) if c != f"_c{i}"])
