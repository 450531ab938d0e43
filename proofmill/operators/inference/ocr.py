"""Aggregate raw OCR detections into documents in reading order."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import evaluate_once, exprs, struct_of
from proofmill.functions.text import blank, trim_whitespace
from proofmill.operators.distribution import ensure_parallelism


def ocr_documents(detections: DataFrame) -> DataFrame:
    """Return one row per scan, with its non-blank `lines` sorted top to bottom, full text and mean confidence.

    Lines without a complete (x, y) corner are positioned by line number. Each group holds only the distinct
    lines of one image, returned by a single OCR call; duplicates are dropped before the shuffle.
    """
    line_struct = struct_of(
        top="coalesce(round(array_min(ys), 2), 10D * line_no)",
        left="coalesce(round(array_min(xs), 2), 0)",
        line_no="line_no",
        bottom="coalesce(round(array_max(ys), 2), 10D * line_no)",
        right="coalesce(round(array_max(xs), 2), 0)",
        text=trim_whitespace("text"),
        basis_points="int(10000 * CAST(least(greatest(nanvl(confidence, 0), 0), 1) AS DECIMAL(5, 4)))",
    )
    with_coordinates = ensure_parallelism(
        detections, "bucket", "object_key"
    ).selectExpr(
        "*",
        "filter(corners, (x, at) -> at % 2 = 0 AND x + get(corners, at + 1) IS NOT NULL) AS xs",
        "filter(corners, (y, at) -> at % 2 = 1 AND y + get(corners, at - 1) IS NOT NULL) AS ys",
    )
    scans = (
        evaluate_once(
            with_coordinates, line=f"if({blank('text')}, NULL, {line_struct})"
        )
        .groupBy("bucket", "object_key")
        .agg(*exprs("sort_array(collect_set(line)) AS lines"))
    )
    total_basis_points = (
        "aggregate(lines, 0L, (total, line) -> total + line.basis_points)"
    )
    return scans.selectExpr(
        "bucket",
        "object_key",
        "if(size(lines) > 0, 'success', 'unreadable') AS status",
        "if(size(lines) > 0, NULL, 'no_text_detected') AS failure_reason",
        "bigint(size(lines)) AS line_count",
        r"array_join(lines.text, '\n') AS full_text",
        f"round({total_basis_points} / greatest(size(lines), 1)) / 10000 AS mean_confidence",
        "lines",
    )
