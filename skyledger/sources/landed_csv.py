"""Parse and audit landed CSV batches with per-file headers.

Spark's CSV reader applies one schema to all files, but here the order, presence and units of the
columns vary by file. Each file is therefore loaded as a row (`file_id`, `file_name`, `landed_at`,
`csv_text`), and every line is parsed using the header of its own file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators.salting import salted_join
from skyledger.schemas import MEASURES, Measure, staging_schema
from skyledger.session import materialize, spread
from skyledger.sources import wide

LINES_PER_CHUNK = 1_000

_VALUE_PARSERS = wide.ValueParsers(
    number=lambda text: F.when(text.rlike(r"\A-?\d+(\.\d+)?\z"), text.cast("double")),
    whole_number=lambda text: F.when(
        text.rlike(r"\A-?\d+(\.0+)?\z"),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    ),
    instant=utc.parse_iso,
)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under `path` (up to 2 GB) as one row, identified by a hash of its path."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_name"),
        utc.to_timestamp_ntz("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("csv_text"),
    )


def parse_files(
    files_df: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Parse files into one row per non-blank data line, or one per file with an invalid header.

    Accepted lines have `file_id`, `line_no` and the staging columns. Rejected lines have a `reason`
    and keep their raw `text`; `line_no` is null when the whole file is rejected.
    """
    has_wrong_field_count = F.array_size("cells") != F.size("header")
    fields = F.transform(F.split("line", ","), lambda field: F.when(field != "", field))
    lines_df = (
        _explode_numbered_lines(_with_header(files_df, measures))
        .withColumn("cells", F.when(F.col("status") == "ok", fields))
        .withColumn(
            "status",
            F.when(has_wrong_field_count, "wrong_cell_count").otherwise(
                F.col("status")
            ),
        )
    )
    parsed_df = wide.with_staging_columns(lines_df, measures, _VALUE_PARSERS, "line")
    staging_columns = staging_schema(measures).names
    return parsed_df.selectExpr(
        "file_id", "line_no", *staging_columns, "reason", "text"
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return each file's header status, line counts and the earlier file it duplicates, if any.

    File contents are read once and never shuffled; duplicates are detected by SHA-256 digest.
    """

    def has_wrong_field_count(line: Column) -> Column:
        return F.size(F.split(line, ",")) != F.size("header")

    data_lines = F.filter("lines", lambda line, index: (index > 0) & (line != ""))
    audit_df = materialize(
        _with_header(files_df)
        .withColumn("data", data_lines)
        .select(
            "file_id",
            "status",
            "culprit",
            F.size("data").cast("bigint").alias("data_lines"),
            F.size(F.filter("data", has_wrong_field_count))
            .cast("bigint")
            .alias("ragged_lines"),
            F.when(F.col("status") != "empty", F.sha2("csv_text", 256)).alias("digest"),
        )
    )
    originals_df = audit_df.groupBy("digest").agg(F.min("file_id").alias("original"))
    return (
        salted_join(audit_df, originals_df, ["digest"], "file_id")
        .withColumn(
            "copy_of", F.when(F.col("original") < F.col("file_id"), F.col("original"))
        )
        .drop("digest", "original")
    )


def _with_header(
    files_df: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    text = F.coalesce("csv_text", F.lit(""))
    split_df = files_df.withColumn("lines", F.split(text, r"\r?\n"))
    split_df = split_df.withColumn("header", F.split(F.col("lines")[0], ","))
    return wide.with_header_check(split_df, measures, ignore_case=True).withColumns(
        {
            "status": F.when(text == "", "empty").otherwise(F.col("status")),
            "culprit": F.when(text != "", F.col("culprit")),
        }
    )


def _explode_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into numbered lines, repartitioning chunks to parse large files in parallel."""
    has_valid_header = F.col("status") == "ok"
    chunk_starts = F.sequence(
        F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(LINES_PER_CHUNK)
    )
    chunks = F.when(
        has_valid_header,
        F.transform(
            chunk_starts, lambda start: F.slice("lines", start, LINES_PER_CHUNK)
        ),
    ).otherwise(F.array(F.array("csv_text")))
    metadata_columns = ["file_id", "landed_at", "header", "names", "status"]
    line_no = F.col("chunk_no") * LINES_PER_CHUNK + F.col("offset") + 2
    return (
        files_df.select(
            *metadata_columns, F.posexplode_outer(chunks).alias("chunk_no", "chunk")
        )
        .transform(spread, "file_id", "chunk_no")
        .select(
            *metadata_columns,
            "chunk_no",
            F.posexplode_outer("chunk").alias("offset", "line"),
        )
        .where(~has_valid_header | (F.col("line") != ""))
        .withColumn("line_no", F.when(has_valid_header, line_no))
    )
