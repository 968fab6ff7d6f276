"""Bronze CSV drops read straight from their folders.

Drops live under `<root>/YYYY/MM/DD/...` (leading zeros optional, sub-folders
allowed). Only names ending in lower-case '.csv' are read, recursively. The
reader skips each file's header, its first line that is not blank, whatever it
says, and keeps the other lines whole; `operators.parse` then splits and types
them, so files and line tables give identical rows.

A file rewritten in place counts as a new version of the same object, told apart
by its modification time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendlake.functions.keys import DEFAULT_BRONZE_PREFIX, path_ingestion_date, relative_path
from spendlake.operators.parse import parse_lines
from spendlake.schemas import BRONZE_COLUMNS

_TORN = "_torn"


def _line_reader(reader, root: str):
    """Whole lines: a reader without quotes, whose separator no line should hold. Where one does, the line is in _TORN."""
    return (
        reader.schema(StructType([StructField("line", StringType()), StructField(_TORN, StringType())]))
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _TORN)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", True)
        .csv(root)
    )


def _file_version() -> list[Column]:
    path, time = F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
    return [F.xxhash64(path, time).alias("file_id"), path.alias("file_path"), time.alias("event_time")]


def file_notices(files: DataFrame, root: str, prefix: str = DEFAULT_BRONZE_PREFIX) -> DataFrame:
    """Object-created notices for `files` (file_id, file_path, event_time) under `root`.

    Their keys are the paths below `root` with the bronze prefix in front.
    """
    none = F.lit(None).cast("string")
    key = F.url_encode(F.concat(F.lit(prefix), relative_path(F.col("file_path"), root)))
    return files.select("file_id", none.alias("bucket"), key.alias("object_key"), none.alias("event_name"), "event_time")


def list_bronze_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_id, file_path, event_time) of every file under `root`, without reading any."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select(*_file_version())


def type_bronze_rows(raw: DataFrame, root: str) -> DataFrame:
    """Parse the lines of bronze CSV files (batch or stream) read under `root`."""
    lines = raw.select(*_file_version(), F.lit(None).cast("int").alias("line_no"), F.coalesce(_TORN, "line").alias("line"))
    parsed = parse_lines(lines, keep_line=True)
    return parsed.withColumn("ingestion_date", path_ingestion_date(F.col("file_path"), root)).select(
        "file_id", "file_path", "event_time", "ingestion_date", "line_no", "line", *BRONZE_COLUMNS, "malformed"
    )


def read_bronze_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows of every '.csv' drop under `root`.

    Columns: file_id, file_path, event_time (when the file was written),
    ingestion_date (from the path; NULL for a bad path), line_no (always NULL:
    a file read in parallel has no line numbers), line,
    the eight typed bronze fields and `malformed`. Empty fields, quoted or not,
    are NULL; a row with other than eight fields is malformed.
    """
    return type_bronze_rows(_line_reader(spark.read, root), root)


def stream_bronze_csv(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The same rows as `read_bronze_csv`, for files as they land under `root`.

    The file source remembers which paths it has processed (in the query's
    checkpoint), so each new file is read once; a file rewritten in place is not
    read again, so corrections arrive as new objects.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return type_bronze_rows(_line_reader(reader, root), root)
