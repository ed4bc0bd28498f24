"""Delimited-text scans and the single-file CSV report sink.

Scans bind columns by position to a declared schema: the header line, when
present, is skipped and its names are not used.  Unquoted empty fields are
NULL, quoted empty fields (``""``) are empty text, and doubled quotes inside
a quoted field stand for one quote.  Leading and trailing blanks are kept.
Files stay splittable by default, so a large extract is read by many tasks in
parallel; text that holds line breaks needs ``multi_line``, which reads each
file in one task.

A file of one column has a trap: its NULL is an empty line, which CSV readers
skip.  Reports of one column are therefore written and read as text lines
(:func:`write_single_csv`, :func:`read_single_column`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Null marker given to the CSV reader.  The parser reports an unquoted empty
# field as this marker, which Spark turns into NULL, while a quoted empty
# field keeps the empty-text value.  It is a control character that does not
# occur in the text of an extract.
UNQUOTED_EMPTY_MARKER = "\u0000"

# Rows in one written file: text with line breaks is read by one task a file, so files must stay small.
ROWS_PER_FILE = 250_000


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
    quote: str = '"',
    escape: str = '"',
    multi_line: bool = False,
    torn_as: str | None = None,
    **options: str,
) -> DataFrame:
    """Read delimited text bound by position to ``schema``.

    With ``multi_line`` a quoted field may hold line breaks.  Without it such a
    record is torn into two rows with too few fields; ``torn_as`` names a text
    column to add that holds the line of such rows and is NULL for whole ones.
    A break inside the last column cannot be told from a whole row.

    Extra reader options (for example ``encoding`` or ``mode``) pass through
    unchanged and override the defaults set here.
    """
    if torn_as:
        schema = StructType([*schema.fields, StructField(torn_as, StringType())])
    reader = (
        spark.read.schema(schema)
        .option("multiLine", multi_line)
        .option("header", header)
        .option("enforceSchema", True)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", escape)
        .option("nullValue", UNQUOTED_EMPTY_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if torn_as:
        reader = reader.option("columnNameOfCorruptRecord", torn_as)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = True,
    compression: str = "none",
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write ``df`` as delimited text that :func:`read_delimited` reads back unchanged.

    NULL becomes an empty field, empty text becomes ``""``, blanks are kept,
    fields holding the delimiter or a quote are quoted and inner quotes are
    doubled.  Each task writes its own part files of at most ``rows_per_file``
    rows, so writing and reading scale with the data; the folder is replaced.
    With ``compression`` (for example ``gzip``) each file is read by one task.
    """
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("compression", compression)
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )


def write_single_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column] = (),
    columns: Sequence[str] | None = None,
    keep_blanks: bool = True,
) -> None:
    """Replace the folder ``path`` with exactly one header CSV file holding ``df``.

    Reports are small, already-reduced results, so gathering them into one
    partition is bounded by the result size, not by the input.  Rows are
    sorted by ``order_by`` inside that single partition, which keeps the file
    in ranking order; ``columns`` then picks the written columns, so a
    measure used only for ordering is not written.  Text is written as it
    is, leading and trailing blanks included; ``keep_blanks=False`` drops
    them the way Spark's CSV writer does by default.  NULL is an empty
    field and empty text is ``""``.
    """
    written = list(columns) if columns is not None else df.columns
    if len(written) == 1 and keep_blanks:
        _write_single_column(df, path, order_by, written[0])
        return
    single = df.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    if columns is not None:
        single = single.select(*columns)
    (
        single.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", not keep_blanks)
        .option("ignoreTrailingWhiteSpace", not keep_blanks)
        .csv(path)
    )


def _write_single_column(df: DataFrame, path: str, order_by: Sequence[Column], column: str) -> None:
    """One line per row after the header; text that a reader could mistake is quoted."""
    text = F.col(column).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    line = F.when(text.isNull(), "").when(text.rlike(r'^\s*$|[",\r\n]'), quoted).otherwise(text)
    header = df.sparkSession.range(1).select(F.lit(0).alias("_part"), F.lit(column).alias("_line"))
    rows = df.withColumns({"_part": F.lit(1), "_line": line}).unionByName(header, allowMissingColumns=True)
    rows.repartition(1).sortWithinPartitions("_part", *order_by).select("_line").write.mode("overwrite").text(path)


def read_single_column(spark: SparkSession, path: str, field: StructField) -> DataFrame:
    """Every row of a one-column report, NULL, empty and blank text included.

    Each file is read whole, since reports are small by design.
    """
    record = r'("(?:[^"]++|"")*+"|[^"\n]*)\n'
    files = spark.read.text(path, wholetext=True)
    lines = files.select(F.posexplode(F.regexp_extract_all("value", F.lit(record), F.lit(1))).alias("n", "line")).where("n > 0")
    inner = F.replace(F.expr("substring(line, 2, length(line) - 2)"), F.lit('""'), F.lit('"'))
    text = F.when(F.col("line") == "", None).when(F.col("line").startswith('"'), inner).otherwise(F.col("line"))
    return lines.select(text.cast(field.dataType).alias(field.name))
