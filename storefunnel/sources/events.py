"""Readers and writers for event tables and exported reports.

Readers declare their schema, so no pass over the data is spent inferring
types, and select columns by name, so tables written by other engines (with
extra columns or another column order) read the same way. Paths may be local,
``file://`` or object-store URIs, and globs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefunnel.schema import CLEAN_SCHEMA, RAW_SCHEMA, TEXT_SCHEMA, require_columns
from storefunnel.session import run_path

# Text layout of times in event exports, e.g. 2030-10-05 14:22:05 UTC.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss z"

# Read option for raw CSV text: a NUL character never occurs in an export, so an
# unquoted empty field reads as NULL while a quoted empty field stays empty text.
# A quote inside a field is doubled, so backslashes and line breaks are ordinary text.
RAW_TEXT_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
}

# Schema of the exported price-band conversion report.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("price_range", T.StringType()),
        T.StructField("top_level_category", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("conversion_rate", T.DoubleType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_events(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read a Parquet event table with a declared schema.

    A column that the stored table lacks is an error naming it: Spark would
    read it as all NULL, and cleaning would then drop every row.
    """
    require_columns(spark.read.parquet(path), schema.fieldNames())
    return spark.read.schema(schema).parquet(path)


def line_by_line_files(spark: SparkSession, path: str, large_bytes: int) -> tuple[list[str], list[str]]:
    """The CSV files at ``path`` that can be read in parts, line by line, and all the others.

    A file below ``large_bytes`` is read by one task either way. A larger one can
    be divided unless a quoted field holds a line break; then some line has an
    odd number of quotes, which many tasks look for at once.
    """
    files = spark.read.format("binaryFile").load(path).select("path", F.col("_metadata.file_path").alias("uri"), "length")
    files = {row.uri: (row.path, row.length) for row in files.toLocalIterator()}
    large = [path for path, length in files.values() if length >= large_bytes]
    if not large:
        return [], [path for path, _ in files.values()]
    lines = spark.read.text(large).select("value", F.col("_metadata.file_path").alias("uri"))
    torn = lines.where(F.length("value") % 2 != F.length(F.replace("value", F.lit('"'), F.lit(""))) % 2)
    torn = {files[row.uri][0] for row in torn.select("uri").distinct().toLocalIterator()}
    whole = set(large) - torn
    return sorted(whole), [path for path, _ in files.values() if path not in whole]


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType, large_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Read headed CSV files, taking each column of ``schema`` by its name in the header.

    Extra columns are left behind, and a missing one is an error naming it.
    All files must have the same header; Spark stops at one that differs. A file
    of ``large_bytes`` or more is read by many tasks, unless quoted fields in it
    hold line breaks.
    """
    header = spark.read.options(**RAW_TEXT_CSV_OPTIONS).csv(path)
    require_columns(header, schema.fieldNames())
    kinds = {f.name: f.dataType for f in schema.fields}
    stored = T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in header.columns])

    def rows(paths: str | list[str], **options: str) -> DataFrame:
        return spark.read.schema(stored).options(**{**RAW_TEXT_CSV_OPTIONS, **options}).csv(paths).select(*schema.fieldNames())

    in_parts, whole = line_by_line_files(spark, path, large_bytes)
    if not in_parts:
        return rows(path)
    divided = rows(in_parts, multiLine="false")
    return divided.union(rows(whole)) if whole else divided


# Fields that pandas reads as missing, the usual spelling of gaps in exported CSV.
MISSING_WORDS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_events_csv(
    spark: SparkSession, path: str, missing_words: Sequence[str] = (), infer: bool = False
) -> DataFrame:
    """Read headed CSV event files with the raw event types.

    Columns are taken by name, and times read like ``2030-10-05 14:22:05 UTC``.
    An empty field is missing, and so is one that is exactly one of
    ``missing_words`` (:data:`MISSING_WORDS` for exports that spell gaps out).
    With ``infer`` the types are guessed instead, at the cost of an extra pass.
    """
    if infer:
        options = {"header": True, "inferSchema": True, "timestampFormat": TIME_TEXT_FORMAT}
        return require_columns(spark.read.options(**options).csv(path), RAW_SCHEMA.fieldNames())
    text = read_csv_by_name(spark, path, TEXT_SCHEMA)
    columns = []
    for field in RAW_SCHEMA.fields:
        value = F.when(~F.col(field.name).isin("", *missing_words), F.col(field.name))
        typed = parse_time_text(value) if field.name == "event_time" else value.try_cast(field.dataType)
        columns.append(typed.alias(field.name))
    return text.select(*columns)


def read_event_text(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw events as untyped text: the nine columns, all strings.

    For CSV, white space arrives as written, and a quoted empty field stays
    apart from a missing one.
    """
    if fmt == "csv":
        return read_csv_by_name(spark, path, TEXT_SCHEMA)
    require_columns(spark.read.format(fmt).load(path), TEXT_SCHEMA.fieldNames())
    return spark.read.schema(TEXT_SCHEMA).format(fmt).load(path)


def parse_time_text(text: Column | str) -> Column:
    """Read ``YYYY-MM-DD HH:MM:SS UTC`` as a UTC timestamp; anything else gives NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(TIME_TEXT_PATTERN), F.try_to_timestamp(c, F.lit(TIME_TEXT_FORMAT)))


def read_foreign_clean_events(
    spark: SparkSession, path: str, columns: Sequence[str] = tuple(CLEAN_SCHEMA.fieldNames())
) -> DataFrame:
    """Read events cleaned by another engine into the cleaned-events schema.

    Only the named ``columns`` are needed and returned; a text ``event_time``
    is parsed as UTC, and extra columns such as a stored row index are left
    behind. Repeats are kept.
    """
    df = require_columns(spark.read.parquet(path), columns)
    text_time = dict(df.dtypes).get("event_time") == "string"
    return df.select(
        *[
            (parse_time_text(c) if c == "event_time" and text_time else F.col(c)).cast(CLEAN_SCHEMA[c].dataType).alias(c)
            for c in columns
        ]
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def write_events(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write an event table as Parquet; ``overwrite`` replaces earlier output.

    An earlier table stays until its replacement has been worked out in full
    and lies in the shared folder, so a run that fails leaves it as it was.
    """
    if mode == "overwrite" and exists(df.sparkSession, path):
        df = written(df, "replacement")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a place of its own in the shared folder and read it back.

    Steps that use it several times read the files instead of repeating the work.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Replace a folder of headed CSV part files with ``df``.

    NULL is written as an empty field and the empty string as ``""``, so
    :func:`read_report` reads both back as they were. Times are written in UTC,
    like ``2030-10-05 14:22:05 UTC``, whatever the session's time zone.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("timeZone", "UTC")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss 'UTC'")
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """Read every part file of a CSV report folder with a declared schema.

    An empty field is NULL; a quoted empty field is the empty string.
    """
    return read_csv_by_name(spark, path, schema)


def value_table(spark: SparkSession, name: str, values: Sequence[str]) -> DataFrame:
    """A one-column relation of literal values, such as the funnel's event labels."""
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, T.StringType())]))
