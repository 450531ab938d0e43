"""Match form labels that have no value to adjacent text lines.

Matching is greedy in reading order, so it cannot be expressed as a join. Lines are indexed by vertical
and then horizontal position, so each label only scans nearby candidates.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa

MATCHED_FIELDS_TYPE = pa.list_(pa.struct({"field": pa.string(), "value": pa.string()}))


def _match_labels_to_values(
    lines: list[dict], overlap: float, tolerance: float
) -> Iterator[tuple[str, str]]:
    unmatched_by_row = defaultdict(list)
    for line_index, line in sorted(enumerate(lines), key=lambda item: item[1]["left"]):
        if line["field"] is None:
            unmatched_by_row[line["middle"], line["height"]].append(
                (line["left"], line_index)
            )
    row_keys = sorted(unmatched_by_row)
    search_radius = 1 + tolerance * max(line["height"] for line in lines)

    for label in (line for line in lines if line["field"] and not line["value"]):
        candidates = []
        start = bisect_left(row_keys, (label["middle"] - search_radius,))
        end = bisect_right(row_keys, (label["middle"] + search_radius,))
        for middle, height in row_keys[start:end]:
            row = unmatched_by_row[middle, height]
            distance = abs(middle - label["middle"])
            leftmost = bisect_left(row, (label["right"] - overlap,))
            if (
                leftmost < len(row)
                and distance <= max(height, label["height"]) * tolerance
            ):
                candidates.append((distance, row[leftmost], leftmost, row))
        if candidates:
            _, (_, line_index), leftmost, row = min(candidates)
            del row[leftmost]
            yield label["field"], lines[line_index]["value"]


def borrow_values(
    forms: pa.ListArray, overlap: float, tolerance: float
) -> pa.ListArray:
    """Return the (field, value) pairs matched to each form's empty labels, in reading order."""
    return pa.array(
        (
            list(_match_labels_to_values(lines, overlap, tolerance)) if lines else []
            for lines in forms.to_pylist()
        ),
        MATCHED_FIELDS_TYPE,
    )
