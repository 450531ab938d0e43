"""Fetch archive byte ranges with coalesced requests, backing off when the host throttles.

Spark merges nearby ranges into requests and slices the responses back into ranges. Python only sends the requests.
"""

import random
import time
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofmill.errors import ThrottledError
from proofmill.functions.sql import MAX_BIGINT, exprs, let
from proofmill.kernels.remote_files import TIMEOUT_SECONDS, RangeReader
from proofmill.operators.distribution import get_shuffle_partitions

REQUEST_KEY = ("warc_filename", "request_offset", "request_length")
RECEIPT_COLUMNS = (
    *REQUEST_KEY,
    "range_count",
    "wanted_bytes",
    "received_bytes",
    "received_sha256",
    "complete_range_count",
)

_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class FetchSettings:
    """Settings for range coalescing, retries and concurrency.

    Ranges are merged if they are at most `max_gap` bytes apart and start in the same `region_bytes` region of a file.
    Regions bound the request size and spread large files across tasks. `connections` limits the number of concurrent
    tasks and defaults to the shuffle partition count. A request that is still throttled or timing out after
    `attempts` tries fails its task.
    """

    max_gap: int = 1024
    region_bytes: int = 8 << 20
    timeout_seconds: float = TIMEOUT_SECONDS
    attempts: int = 10
    first_wait_seconds: float = 0.5
    max_wait_seconds: float = 120.0
    connections: int = 0

    def __post_init__(self):
        if (
            min(self.max_gap, self.connections) < 0
            or min(self.region_bytes, self.attempts) < 1
        ):
            raise ValueError(
                "max_gap and connections may not be negative, and region_bytes and attempts not below 1"
            )


class PacedReader:
    """Per-task range reader for a single host, with retries and adaptive exponential backoff.

    Throttling or a timeout doubles the delay before the next request, and a success halves it. The delay persists
    across requests, so the request rate settles near the host's rate limit. Jitter prevents synchronized retries.
    """

    def __init__(self, reader: RangeReader, settings: FetchSettings):
        self._reader = reader
        self._settings = settings
        self._pause = 0.0

    def read(self, filename: str, offset: int, length: int) -> bytes | None:
        settings = self._settings
        for attempt in count(1):
            if self._pause:
                time.sleep(self._pause * random.uniform(1, 1.5))
            try:
                content = self._reader(
                    filename, offset, length, settings.timeout_seconds
                )
            except (ThrottledError, TimeoutError) as error:
                if attempt == settings.attempts:
                    raise
                retry_after = (
                    error.retry_after if isinstance(error, ThrottledError) else 0
                )
                self._pause = min(
                    max(2 * self._pause, settings.first_wait_seconds, retry_after),
                    settings.max_wait_seconds,
                )
            else:
                if len(content or b"") > length:
                    raise OSError(
                        f"the reader gave {len(content)} bytes of {filename}, but {length} were asked for"
                    )
                self._pause = (
                    self._pause / 2
                    if self._pause > settings.first_wait_seconds / 8
                    else 0.0
                )
                return content


def plan_requests(
    ranges: DataFrame, settings: FetchSettings = FetchSettings()
) -> DataFrame:
    """Coalesce ranges into one row per request, with `range_count`, `wanted_bytes` and the input rows as `wanted`.

    In offset order, a range is merged into the current request unless it starts more than `max_gap` bytes past that
    request's end, so adjacent, overlapping and nested ranges all merge. `wanted_bytes` counts the bytes they cover.
    The ranges are shuffled once, to the tasks that will send the requests.
    """
    window_prefix = "OVER (PARTITION BY warc_filename, region ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        ranges.selectExpr(
            "struct(*) AS part",
            "warc_filename",
            f"warc_offset div {settings.region_bytes} AS region",
            f"warc_offset % {settings.region_bytes} AS start",
            f"coalesce(try_add(start, warc_length), {MAX_BIGINT}) AS stop",
        )
        .repartition(
            settings.connections or get_shuffle_partitions(ranges),
            "warc_filename",
            "region",
        )
        .selectExpr("*", f"max(stop) {window_prefix} 1 PRECEDING) AS reach")
        .selectExpr(
            "*",
            f"max(if(start - reach <= {settings.max_gap}, NULL, start)) {window_prefix} CURRENT ROW) AS opening",
        )
        .groupBy("warc_filename", "region", "opening")
        .agg(
            *exprs(
                "min(part.warc_offset) AS request_offset",
                "max(stop) - opening AS request_length",
                "count(*) AS range_count",
                "sum(greatest(stop - greatest(start, reach), 0)) AS wanted_bytes",
                "collect_list(part) AS wanted",
            )
        )
        .drop("region", "opening")
    )


def send_requests(
    requests: DataFrame, reader: RangeReader, settings: FetchSettings = FetchSettings()
) -> DataFrame:
    """Fetch each request in a single read and add the available bytes as `content`, or null if the file is missing."""

    def send(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        paced_reader = PacedReader(reader, settings)
        for batch in batches:
            responses, buffered_bytes = [], 0
            for sent_count, request in enumerate(batch.to_pylist(), 1):
                responses.append(paced_reader.read(*request.values()))
                buffered_bytes += len(responses[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or sent_count == len(batch):
                    yield pa.array(responses, pa.binary())
                    responses, buffered_bytes = [], 0

    return requests.withColumn(
        "content",
        F.arrow_udf(send, "binary").asNondeterministic()(F.struct(*REQUEST_KEY)),
    )


def slice_ranges_expr(base_offset: str) -> str:
    """Build a SQL expression that slices `content` into a (`part`, `record_bytes`) struct per `wanted` range.

    `base_offset` is the file offset at which `content` starts. `record_bytes` is empty if the range extends past
    the end of `content`, and null if `content` is null.
    """
    start_expr = f"(part.warc_offset - {base_offset})"
    slice_expr = f"""CASE WHEN {start_expr} <= length(file) - part.warc_length
        THEN substring(file, int({start_expr}) + 1, int(part.warc_length)) WHEN file IS NOT NULL THEN X'' END"""
    return let(
        "file",
        "content",
        f"transform(wanted, part -> struct(part, {slice_expr} AS record_bytes))",
    )


def fetch_ranges(
    ranges: DataFrame,
    reader: RangeReader,
    settings: FetchSettings = FetchSettings(),
    receipts: bool = False,
) -> DataFrame:
    """Fetch each range as `record_bytes`: empty if the range extends past EOF, and null if the file is missing.

    Neither case affects other ranges. If `receipts` is set, the first range of each request also carries the request
    metadata as `receipt`, so one pass produces both. Every action on the result sends the requests again.
    """
    responses = send_requests(
        plan_requests(ranges, settings), reader, settings
    ).selectExpr(
        "* EXCEPT (content, wanted)",
        f"{slice_ranges_expr('request_offset')} AS pieces",
        "bigint(length(content)) AS received_bytes",
        "sha2(content, 256) AS received_sha256",
        "bigint(size(filter(pieces, piece -> length(piece.record_bytes) > 0))) AS complete_range_count",
    )
    receipt_exprs = (
        [f"if(place = 0, struct({', '.join(RECEIPT_COLUMNS)}), NULL) AS receipt"]
        if receipts
        else []
    )
    exploded_ranges = responses.selectExpr(
        *RECEIPT_COLUMNS, "posexplode(pieces) AS (place, piece)"
    )
    return exploded_ranges.selectExpr(
        "piece.part.*", "piece.record_bytes", *receipt_exprs
    )
