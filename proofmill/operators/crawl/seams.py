"""Reconcile archive splits that were read speculatively from guessed start offsets.

A gzip member's start offset is only known from the end of the previous member. A split's guessed offset is therefore
confirmed once all earlier splits are confirmed and their last record ends exactly at that offset. This check runs on
one summary row per split, never on individual records.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.quality import union_by_name
from proofmill.scratch import materialize, materialize_with_metric

_IS_EOF_MARKER = "warc_length = 0"


def _compute_split_spans(records: DataFrame, split_bytes: int) -> DataFrame:
    """Compute the byte span of the records that start in each split. An EOF marker gets its own span."""
    splits = records.groupBy(
        *exprs(
            "warc_filename",
            f"warc_offset div {split_bytes} AS split",
            f"{_IS_EOF_MARKER} AS is_end",
        )
    )
    return splits.agg(
        *exprs("min(warc_offset) AS begins", "max(warc_offset + warc_length) AS ends")
    )


def _find_first_discontinuities(spans: DataFrame) -> DataFrame:
    """Find each file's first non-contiguous span, with its actual (`doubted`) and expected (`entry`) start offsets."""
    boundaries = spans.selectExpr(
        "*",
        "lag(ends, 1, 0) OVER (PARTITION BY warc_filename ORDER BY begins) AS entry",
    )
    first_mismatch_expr = (
        "min(struct(begins AS doubted, entry)) FILTER (WHERE begins != entry) AS seam"
    )
    files = boundaries.groupBy("warc_filename").agg(
        *exprs("max(begins) AS size", first_mismatch_expr)
    )
    return files.filter("seam IS NOT NULL").select("warc_filename", "size", "seam.*")


def reconcile_splits(
    speculative_records: DataFrame,
    split_bytes: int,
    reread_splits: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Correct misaligned splits so the records match a sequential read of each file.

    `speculative_records` holds the records found in each split, plus a zero-length EOF marker per multi-split file.
    `reread_splits` maps rows of `warc_filename`, `size` and `entry` to the records from that offset to the end of its
    split. Each pass repairs the first discontinuity in every file, so well-formed archives of typical pages need none.
    """
    speculative_records, multi_split_file_count = materialize_with_metric(
        speculative_records, "guessed-records", f"count_if({_IS_EOF_MARKER})"
    )
    if not multi_split_file_count:
        return speculative_records
    spans = materialize(_compute_split_spans(speculative_records, split_bytes), "spans")
    invalid_splits = []
    repaired_records = []
    while True:
        discontinuities, discontinuity_count = materialize_with_metric(
            _find_first_discontinuities(spans), "breaks", "count(*)"
        )
        if not discontinuity_count:
            break
        repaired_records.append(
            materialize(
                reread_splits(discontinuities.select("warc_filename", "size", "entry")),
                "mended-records",
            )
        )
        is_invalid = f"(NOT is_end AND begins >= doubted AND split <= entry div {split_bytes}) IS TRUE"
        joined_spans = spans.join(discontinuities, "warc_filename", "left")
        invalid_splits.append(
            joined_spans.filter(is_invalid).select("warc_filename", "split")
        )
        retained_spans = joined_spans.filter(f"NOT ({is_invalid})").select(
            spans.columns
        )
        spans = materialize(
            union_by_name(
                retained_spans, _compute_split_spans(repaired_records[-1], split_bytes)
            ),
            "spans",
        )
    records = speculative_records.filter(f"NOT {_IS_EOF_MARKER}")
    if not invalid_splits:
        return records
    keyed_records = records.selectExpr("*", f"warc_offset div {split_bytes} AS split")
    return union_by_name(
        skew_safe_join(
            keyed_records,
            union_by_name(*invalid_splits),
            ["warc_filename", "split"],
            "left_anti",
        ).drop("split"),
        *repaired_records,
    )
