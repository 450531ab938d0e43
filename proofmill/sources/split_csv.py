"""Read multiline CSV in parallel, with multiple tasks per file.

Spark reads a multiline CSV file in one task, because a task starting mid-file cannot tell if it is inside quotes.
Here each chunk first counts its quotes and finds its first record offset for both possible quote states. A prefix sum
over the counts then determines the actual state, and tasks read splits aligned to record boundaries. Spark still
parses the fields. See Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics" (2019).
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofmill.functions.arrow import kernel_column
from proofmill.functions.sql import quoted
from proofmill.kernels import csv_records
from proofmill.kernels.remote_files import is_supported_uri
from proofmill.operators.distribution import estimate_scan_bytes, get_shuffle_partitions
from proofmill.scratch import materialize_with_metric
from proofmill.sources.filesystem import SharedPath

DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    **DIALECT,
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

SPLIT_BYTES = 32 << 20

_IS_COMPRESSED_SQL = r"path RLIKE r'\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$'"


def _find_record_boundaries(
    files: DataFrame, split_bytes: int, num_partitions: int
) -> DataFrame:
    """Return each chunk's record-aligned `start` and `stop` offsets, and whether it is safe to split (`regular`)."""
    chunk_expr = f"struct(path, offset, least({split_bytes}, length - offset) AS size)"
    chunk_profile = kernel_column(
        csv_records.survey_chunks, csv_records.CHUNK_PROFILE_TYPE, chunk_expr
    )
    offset_window = "PARTITION BY path ORDER BY offset"
    over_file = "OVER (PARTITION BY path)"
    return (
        files.selectExpr(
            "path",
            "length",
            f"explode(sequence(0L, length - 1, {split_bytes})) AS offset",
        )
        .repartition(num_partitions)
        .withColumn("survey", chunk_profile)
        .selectExpr(
            "*",
            f"int((sum(survey.quotes) OVER ({offset_window}) - survey.quotes) % 2) AS inside",
        )
        .selectExpr(
            "*",
            "survey.outlooks[inside] AS seen",
            "if(offset = 0, 0, seen.first_start) AS start",
        )
        .selectExpr(
            "path",
            "start",
            f"coalesce(lead(start) IGNORE NULLS OVER ({offset_window}), length) AS stop",
            f"sum(seen.returns) {over_file} > 0 AS has_returns",
            f"seen.regular AND sum(seen.returns) {over_file} IN (0, sum(seen.feeds) {over_file}) AS regular",
        )
    )


def read_csv(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a CSV file or a directory of CSV files, with one string column per header field.

    The result does not depend on `split_bytes`. Falls back to Spark's unsplit reader if no file exceeds it, or if
    quote counting is unreliable: a file is compressed, has mixed line endings or has a quote in an unquoted field.
    """
    unsplit_df = spark.read.csv(path, **READ_OPTIONS)
    if (
        scan_bytes := estimate_scan_bytes(unsplit_df)
    ) <= split_bytes or not is_supported_uri(SharedPath(spark, path).uri):
        return unsplit_df
    listing = spark.read.format("binaryFile").load(path)
    files = listing.select("path", "length")
    is_partitioned = listing.columns[-1] != "content"
    if (
        is_partitioned
        or not files.selectExpr(
            f"max(length) > {split_bytes} AND NOT any({_IS_COMPRESSED_SQL})"
        ).first()[0]
    ):
        return unsplit_df
    num_partitions = max(
        min(math.ceil(scan_bytes / split_bytes), get_shuffle_partitions(files)),
        math.ceil(scan_bytes / SPLIT_BYTES),
    )
    splits, num_irregular = materialize_with_metric(
        _find_record_boundaries(files, split_bytes, num_partitions),
        "spans",
        "count_if(NOT regular)",
    )
    if num_irregular:
        return unsplit_df

    fields = F.from_csv(
        F.col("record").cast("string"),
        unsplit_df.schema.toDDL(),
        {**DIALECT, "mode": "FAILFAST"},
    )
    partitioned_splits = splits.filter("start < stop").repartition(num_partitions)
    records = partitioned_splits.mapInArrow(
        csv_records.cut_records, "record binary, is_header boolean"
    )
    parsed_df = records.filter("length(record) > 0").select(
        "is_header", F.explode(F.array(fields)).alias("row")
    )
    expected_header = (
        f"array({', '.join(quoted(name.lower()) for name in unsplit_df.columns)})"
    )
    error_expr = f"raise_error({quoted(f'the headers of the files in {path} differ')})"
    is_data = f"if(is_header, if(transform(array(row.*), name -> lower(name)) <=> {expected_header}, false, {error_expr}), true)"
    return (
        parsed_df.selectExpr("row", f"{is_data} AS is_data")
        .filter("is_data")
        .select("row.*")
    )
