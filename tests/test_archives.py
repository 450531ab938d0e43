"""Web archives as a table, and fetching their ranges. All archives, damage and hosts are made up for the tests."""

import gzip
import io
import random
import time
import tracemalloc
import urllib.request
import uuid
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext

from proofmill.cli import main
from proofmill.errors import DataQualityError, ThrottledError
from proofmill.kernels import remote_files
from proofmill.kernels.archives import find_record, scan_records
from proofmill.operators.crawl.captures import RANGE_KEY
from proofmill.operators.crawl.coverage import mark_indexed
from proofmill.operators.crawl.fetching import FetchSettings, PacedReader
from proofmill.plans import range_fetch
from proofmill.sources import warc
from proofmill.sources.releases import current_release
from proofmill.sources.tables import CRAWL_CAPTURES
from tests.models import crawl as model
from tests.support import builders as build
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows

PAGES = [build.make_warc_record(f"http://a.test/{n}", b"page %d" % n) for n in range(4)]
EDGE_CASE_RECORDS = [
    build.make_warc_record("http://a.test/", b"", Type="request", Date=None),
    build.make_warc_record(
        "http://a.test/",
        random.Random(1).randbytes(3_000_000),
        Type=" response ",
        type="second",
    ),
    gzip.compress(
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\ndns\r\n\r\n"
    ),
]
FILES = {
    "2025/sound.warc.gz": b"".join(PAGES + EDGE_CASE_RECORDS),
    "2025/cut.warc.gz": PAGES[0] + PAGES[1][:-1],
    "a b%20.warc.gz": PAGES[0] + gzip.compress(b"no record") + PAGES[1],
    "short.warc.gz": gzip.compress(b"WARC/1.0\r\nContent-Length: 99\r\n\r\nless"),
    "empty.warc.gz": b"",
}
RECORDS = [
    record
    for name, content in FILES.items()
    for record in model.parse_archive_records(name, content)
]


@pytest.fixture
def folder(tmp_path):
    for name, content in (FILES | {"_SUCCESS": b"hidden"}).items():
        (path := tmp_path / "archives" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "archives")


def test_scan_covers_whole_file_when_truncated_or_corrupted_at_any_offset():
    intact = PAGES[0] + PAGES[1]
    for offset in range(len(intact)):
        for archive in (
            intact[:offset],
            intact[:offset] + b"\xff" + intact[offset + 1 :],
        ):
            records = scan_records(io.BytesIO(archive), "file", 0, len(archive))
            actual = [{name: row.get(name) for name in RECORDS[0]} for row in records]
            assert actual == model.parse_archive_records("file", archive)


def test_large_record_is_indexed_in_bounded_memory():
    record = build.make_warc_record("http://a.test/", bytes(60_000_000))
    tracemalloc.start()
    (row,) = scan_records(
        io.BytesIO(record), "file", 0, len(record), max_payload_bytes=100
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (row["payload_bytes"], row["payload"]) == (
        60_000_000,
        None,
    ) and peak < 10_000_000


def test_filename_filter_pushdown_skips_unmatched_files(
    spark, folder, tmp_path, monkeypatch
):
    def spy(stream, name, *args):
        (tmp_path / f"opened-{uuid.uuid4().hex}").write_text(name)
        return scan_records(stream, name, *args)

    monkeypatch.setattr(warc, "scan_records", spy)
    warc.register(spark)
    condition = "warc_filename LIKE '2025/%' AND warc_filename NOT IN ('2025/sound.warc.gz', 'x') AND readable"
    assert (
        spark.read.format("warc")
        .load(folder, skip_files=True)
        .filter(condition)
        .count()
        == 1
    )
    assert warc.read_records(spark, folder, where=condition).count() == 1
    assert [path.read_text() for path in tmp_path.glob("opened-*")] == [
        "2025/cut.warc.gz"
    ] * 2


def test_pushed_filters_do_not_leak_between_queries_on_same_dataframe(spark, folder):
    warc.register(spark)
    filtered_df = warc.read_records(spark, folder, where="warc_filename > ''")
    for records_df in (spark.read.format("warc").load(folder), filtered_df):
        lower_df, upper_df = (
            records_df.filter(f"warc_filename {op} 'a'") for op in ("<", ">=")
        )
        assert lower_df.union(upper_df).count() == len(RECORDS)
        assert_same_rows(collect_rows(records_df), RECORDS)
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_find_record_searches_from_any_offset_within_split_bounds():
    archive = PAGES[0] + gzip.compress(b"no record") + PAGES[1]
    second_offset = len(archive) - len(PAGES[1])
    for start in range(1, second_offset + 1):
        assert (
            find_record(io.BytesIO(archive), start, second_offset + 1, len(archive))
            == second_offset
        )
        assert (
            find_record(io.BytesIO(archive), start, second_offset, len(archive)) is None
        )


def test_large_archive_is_split_across_tasks_without_duplicate_reads(
    spark, tmp_path, monkeypatch
):
    def spy(*args):
        for record in scan_records(*args):
            (tmp_path / f"read-{uuid.uuid4().hex}").write_text(
                str(TaskContext.get().taskAttemptId())
            )
            yield record

    monkeypatch.setattr(warc, "scan_records", spy)
    bodies = [
        random.Random(n).randbytes(9000 if n % 50 == 7 else n) for n in range(300)
    ]
    archive = b"".join(
        build.make_warc_record(f"http://a.test/{n}", body)
        for n, body in enumerate(bodies)
    )
    (path := tmp_path / "large.warc.gz").write_bytes(archive)
    records_df = warc.read_split_records(
        spark, str(path), max_payload_bytes=9000, split_bytes=2000
    )
    assert_same_rows(
        collect_rows(records_df.drop("payload")),
        model.parse_archive_records(path.name, archive),
    )
    assert [
        row.payload for row in records_df.orderBy("warc_offset").collect()
    ] == bodies
    task_ids = [path.read_text() for path in tmp_path.glob("read-*")]
    assert len(task_ids) == 300 and len(set(task_ids)) >= 4


@pytest.mark.parametrize("split_bytes", [len(PAGES[0]), 700])
def test_split_reads_handle_nested_records_and_corruption(spark, tmp_path, split_bytes):
    pages = b"".join(PAGES)
    outer_record = gzip.compress(
        gzip.decompress(
            build.make_warc_record("http://a.test/copy.warc.gz", pages * 2)
        ),
        0,
    )
    assert pages in outer_record
    files = {
        "nested": pages + outer_record + pages * 2,
        "nested-last": pages + outer_record,
        "damaged": pages + gzip.compress(b"no record") + pages * 3,
        "cut": PAGES[0] + PAGES[1][:-1],
        "junk": bytes(1500) + pages,
        "small": PAGES[0],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        record
        for name, content in files.items()
        for record in model.parse_archive_records(name, content)
    ]
    assert_same_rows(
        collect_rows(
            warc.read_split_records(spark, str(tmp_path), split_bytes=split_bytes)
        ),
        expected,
    )


def test_manifest_limits_reads_to_listed_ranges(spark, folder):
    name = "2025/sound.warc.gz"
    offset = len(PAGES[0])
    length = len(PAGES[1] + PAGES[2])
    ranges = [(name, offset, length)] * 2 + [
        (name, 1, 50),
        (name, 2**62, 9),
        ("absent", 0, 9),
        (name, None, 9),
    ]
    manifest_df = spark.createDataFrame(
        ranges, "warc_filename string, warc_offset long, warc_length long"
    )
    records_df = warc.read_records(spark, folder, manifest_df, max_payload_bytes=100)
    expected = {
        offset: b"page 1",
        offset + len(PAGES[1]): b"page 2",
        1: None,
        2**62: None,
        0: None,
    }
    assert collect_by_key(records_df, "warc_offset", "payload") == expected


def test_nearby_manifest_ranges_are_merged_and_oversized_range_is_isolated(
    spark, folder, tmp_path, monkeypatch
):
    class LoggingReader(PacedReader):
        def read(self, name, offset, length):
            (tmp_path / f"request-{uuid.uuid4().hex}").write_text(str(offset))
            return super().read(name, offset, length)

    monkeypatch.setattr(warc, "PacedReader", LoggingReader)
    valid_rows = [
        row for row in RECORDS if row["warc_filename"] == "2025/sound.warc.gz"
    ]
    expected = [valid_rows[0], valid_rows[2], valid_rows[3], valid_rows[-1]]
    oversized_row = dict.fromkeys(valid_rows[-1]) | {
        name: valid_rows[-1][name] for name in RANGE_KEY[:2]
    }
    expected.append(oversized_row | dict(warc_length=2**63 - 1, readable=False))
    manifest_df = spark.createDataFrame(
        [[row[name] for name in RANGE_KEY] for row in expected], list(RANGE_KEY)
    )
    manifest_df.coalesce(1).write.parquet(manifest_path := str(tmp_path / "manifest"))
    warc.register(spark)
    assert_same_rows(
        collect_rows(spark.read.format("warc").load(folder, manifest=manifest_path)),
        expected,
    )
    assert sorted(int(path.read_text()) for path in tmp_path.glob("request-*")) == [
        0,
        valid_rows[-1]["warc_offset"],
    ]


def test_mark_indexed_matches_containing_ranges_across_regions(spark):
    rng = random.Random(4)
    records = [(name, offset, 10) for name in "ab" for offset in range(0, 2000, 10)]
    ranges = [
        (rng.choice("ac"), rng.randrange(-20, 2000), rng.choice((-5, 9, 10, 15, 170)))
        for _ in range(90)
    ]
    marked_df = mark_indexed(
        *(spark.createDataFrame(rows, list(RANGE_KEY)) for rows in (records, ranges)),
        region_bytes=64,
    )
    assert sorted(map(tuple, marked_df.collect())) == [
        (
            name,
            offset,
            10,
            any(
                file == name and start <= offset <= start + size - 10
                for file, start, size in ranges
            ),
        )
        for name, offset, _ in records
    ]


def test_unreadable_spans_are_reported_and_fail_strict_indexing(spark, folder, output):
    assert (
        main(["archive-index", folder, output, "--strict"]) == 1
        and not Path(output).exists()
    )
    assert main(["archive-index", folder, output]) == 0
    release = current_release(spark, output)
    assert_same_rows(
        collect_rows(release.table("unreadable_spans")),
        [row for row in RECORDS if not row["readable"]],
    )
    sizes = collect_by_key(release.table("coverage"), "warc_filename", "byte_size")
    assert sizes == {name: len(content) for name, content in FILES.items() if content}


def test_range_fetch_merges_nearby_ranges_and_retries_throttled_requests(
    spark, tmp_path, output
):
    rng = random.Random(7)
    settings = FetchSettings(20, 1000, timeout_seconds=7, first_wait_seconds=0.001)
    archives, ((template,), _) = {build.ARCHIVE_PATH: rng.randbytes(5000)}, build.crawl(
        [("http://a.test/", b"x")]
    )
    ranges = {
        (build.ARCHIVE_PATH + "x" * (n < 5), rng.randrange(5200), rng.randint(1, 60))
        for n in range(150)
    }
    manifest_df = build.create_df(
        spark,
        CRAWL_CAPTURES,
        [template | dict(zip(RANGE_KEY, key)) for key in [*ranges] * 2],
    )

    def throttled_reader(name, offset, length, timeout):
        with open(
            tmp_path / f"request-{len(name)}-{offset}-{length}-{timeout}", "a"
        ) as log:
            log.write("x")
            if log.tell() < 3:
                raise ThrottledError
        return archives[name][offset : offset + length] if name in archives else None

    release = range_fetch.run(spark, manifest_df, throttled_reader, output, settings)
    expected = model.merge_range_requests(ranges, archives, 20, 1000)
    assert_same_rows(collect_rows(release.table("requests")), expected)
    assert [path.read_text() for path in tmp_path.glob("request-*-7")] == ["xxx"] * len(
        expected
    )
    complete = {key for key in ranges if key[0] in archives and key[1] + key[2] <= 5000}
    fetched = (
        release.table("ranges")
        .filter("problem IS NULL")
        .select(*RANGE_KEY, "record_bytes")
        .collect()
    )
    assert set(map(tuple, fetched)) == {
        (name, start, size, archives[name][start : start + size])
        for name, start, size in complete
    }
    assert (
        len(expected) < 75
        and release.rows("incomplete_ranges") == len(ranges - complete) > 5
    )
    with pytest.raises(DataQualityError, match="incomplete"):
        range_fetch.run(
            spark, manifest_df, throttled_reader, output, settings, strict=True
        )
    assert str(current_release(spark, output).folder) == str(release.folder)


def test_backoff_persists_across_requests_until_host_recovers(monkeypatch):
    statuses = iter([503, 429, 206, 206, *[503] * 3])
    delays = []

    def fake_urlopen(request, timeout):
        if (status := next(statuses)) != 206:
            raise HTTPError(
                request.full_url,
                status,
                "slow down",
                {"Retry-After": "8"} if status == 429 else {},
                None,
            )
        response = io.BytesIO(b"ok")
        response.status = status
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(time, "sleep", delays.append)
    monkeypatch.setattr(random, "uniform", min)
    reader = PacedReader(
        remote_files.make_range_reader("https://a.test"),
        FetchSettings(attempts=3, first_wait_seconds=1),
    )
    assert [reader.read("file", 0, 2), reader.read("file", 2, 2)] == [
        b"ok",
        b"ok",
    ] and delays == [1, 8, 4]
    with pytest.raises(ThrottledError):
        reader.read("file", 4, 2)
