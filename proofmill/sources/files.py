"""Read Parquet, CSV and JSON Lines files with explicit schemas, and write them so that they round-trip exactly."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofmill.errors import DataQualityError
from proofmill.functions.json_values import (
    is_json,
    starts_like_json_object,
    parsed,
    parse_string_array,
)
from proofmill.functions.sql import evaluate_once
from proofmill.functions.text import blank, parse_iso_date
from proofmill.sources.split_csv import DIALECT, read_csv
from proofmill.sources.tables import EVIDENCE_LINKS, PHOTO_LABELS, WEB_DOCUMENTS, Table

Source = str | DataFrame
"""A path to a file or a directory of part files, or an existing DataFrame."""

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def infer_format(path: str) -> str:
    """Return 'parquet' or 'jsonl' based on the path's extension, defaulting to 'csv'."""
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    return suffix if suffix in ("parquet", "jsonl") else "csv"


def _read_json_object_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate each `line`, since Spark's JSON reader accepts trailing content and top-level arrays."""
    error_expr = "raise_error(concat('malformed JSON line in ', _metadata.file_path))"
    line_expr = f"if({starts_like_json_object('value')} AND {is_json('value')}, value, {error_expr})"
    return evaluate_once(
        spark.read.text(path).filter(f"NOT {blank('value')}"), line=line_expr
    )


def _read_json_lines(spark: SparkSession, path: str, table: Table) -> DataFrame:
    select_exprs = (
        f"coalesce(row.{name}, {table.defaults.get(name, 'NULL')}) AS {name}"
        for name in table.columns
    )
    return evaluate_once(
        _read_json_object_lines(spark, path), row=parsed("line", table.schema)
    ).selectExpr(*select_exprs)


def read_record_fields(
    spark: SparkSession, source: Source, id_column: str
) -> DataFrame:
    """Return each record's ID and its field names as `keys`, including fields with null values.

    For tabular sources, the field names are the column names.
    """
    if isinstance(source, str) and infer_format(source) == "jsonl":
        id_expr = f"{parsed('line', f'{id_column} string')}.{id_column} AS {id_column}"
        return _read_json_object_lines(spark, source).selectExpr(
            id_expr, "json_object_keys(line) AS keys"
        )
    df = read_raw(spark, source, Table(id_column, {}))
    return df.select(id_column, F.lit(df.columns).alias("keys"))


def read_raw(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read the source without casting its columns. CSV columns are all strings, and '' is read as null."""
    if isinstance(source, DataFrame):
        return source
    if infer_format(source) == "parquet":
        return spark.read.parquet(source)
    if infer_format(source) == "jsonl":
        return _read_json_lines(spark, source, table)
    return read_csv(spark, source)


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read the source and conform it to the table's schema.

    Missing optional columns use their defaults, missing required columns raise an error, and values
    that cannot be cast become null.
    """
    raw_df = read_raw(spark, source, table)
    return raw_df.selectExpr(*build_cast_expressions(table, dict(raw_df.dtypes)))


def build_cast_expressions(table: Table, source_dtypes: Mapping[str, str]) -> list[str]:
    """Build SQL expressions that cast the source columns to the table's schema."""
    missing_columns = [
        name
        for name in table.columns
        if name not in source_dtypes and name not in table.defaults
    ]
    if missing_columns:
        raise DataQualityError(
            f"{table.name} lacks the required columns {', '.join(missing_columns)}"
        )

    def cast_column(name: str, dtype: str) -> str:
        if source_dtypes.get(name) == "string" and "<" in dtype:
            return parsed(name, dtype)
        return f"try_cast({name if name in source_dtypes else table.defaults[name]} AS {dtype})"

    return [
        f"{cast_column(name, dtype)} AS {name}" for name, dtype in table.columns.items()
    ]


def read_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Read a document snapshot. Only the six base columns are required; null titles and bodies become ''."""
    documents = read_table(spark, source, WEB_DOCUMENTS).fillna("", ["title", "body"])
    return documents.selectExpr(
        *documents.columns[:7],
        "bigint(length(body)) AS block_chars",
        *documents.columns[7:],
    )


def read_links(spark: SparkSession, source: Source) -> DataFrame:
    """Read evidence links and parse `observed_at`. Anything but a valid yyyy-MM-dd date becomes null."""
    return read_table(spark, source, EVIDENCE_LINKS).withColumn(
        "observed_at", F.expr(parse_iso_date("observed_at"))
    )


def read_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Read photo labels, adding `damaged_parts` and `damage_types` arrays from array or JSON string input."""
    array_exprs = (
        f"{parse_string_array(f'{name}_json')} AS {name}"
        for name in ("damaged_parts", "damage_types")
    )
    return read_table(spark, source, PHOTO_LABELS).selectExpr("*", *array_exprs)


def write_table(df: DataFrame, path: str) -> None:
    """Write a new directory of part files in the format of the path's extension. CSV stores nested values as JSON."""
    if infer_format(path) == "parquet":
        df.write.parquet(path, compression="zstd")
    elif infer_format(path) == "jsonl":
        df.write.options(ignoreNullFields=False, **_TIMESTAMP_OPTIONS).json(path)
    else:
        csv_df = df.selectExpr(
            *(
                f"to_json({name}) AS {name}" if "<" in dtype else name
                for name, dtype in df.dtypes
            )
        )
        csv_df.write.options(header=True, **DIALECT, **_TIMESTAMP_OPTIONS).csv(path)
