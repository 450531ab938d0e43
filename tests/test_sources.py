"""Tests for file sources, object stores, pins, releases and databases, mostly using exact round trips."""

import io
import json
import random
import urllib.request
import uuid
from datetime import date
from pathlib import Path
from urllib.error import HTTPError

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from proofmill.errors import DataQualityError
from proofmill.kernels import remote_files
from proofmill.sources import files
from proofmill.sources.objects import open_objects
from proofmill.sources.pins import Pin, digest_inputs, verify_pin
from proofmill.sources.releases import current_release, new_release
from proofmill.sources.tables import (
    AUDIT_PROJECTS,
    CASE_REQUIREMENTS,
    CLAIMS,
    EVIDENCE_LINKS,
    WEB_DOCUMENTS,
)
from tests.support.builders import NOON, claim, create_df, sha256, make_tender
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


@pytest.mark.parametrize("suffix", ["csv", "parquet", "jsonl"])
def test_round_trip_preserves_arbitrary_text_and_defaults_missing_provenance(
    spark, output, suffix
):
    rng = random.Random(2)
    fragments = [
        "a",
        " ",
        "\r",
        "\n",
        "\r\n",
        '"',
        '""',
        ",",
        "\\",
        "#",
        "\t",
        "\0",
        "\N{BOM}",
        "e\N{COMBINING TILDE}",
        "😀",
        "null",
    ]
    rows = [
        dict(
            doc_id=f"#{n}",
            body="".join(rng.choices(fragments, k=n % 6)),
            crawled_at=date(2025, 1, 1),
        )
        for n in range(2000)
    ]
    files.write_table(
        create_df(spark, WEB_DOCUMENTS, rows).select(*list(WEB_DOCUMENTS.columns)[:6]),
        f"{output}.{suffix}",
    )
    loaded_df = files.read_documents(spark, f"{output}.{suffix}")
    defaults = dict(
        title="", source=None, block_index=0, capture_url="", warc_offset=None
    )
    expected = [row | defaults | dict(block_chars=len(row["body"])) for row in rows]
    assert_same_rows(collect_rows(loaded_df.select(*expected[0])), expected)


@pytest.mark.parametrize("suffix", ["csv", "jsonl"])
def test_round_trip_preserves_nested_values_and_microseconds(spark, output, suffix):
    microsecond_claim = claim("C", []) | dict(
        submitted_at=NOON.replace(microsecond=123456)
    )
    for table, row in (
        (AUDIT_PROJECTS, make_tender("PRJ-1")[0]),
        (CLAIMS, microsecond_claim),
    ):
        files.write_table(
            create_df(spark, table, [row]), path := f"{output}/{table.name}.{suffix}"
        )
        assert_same_rows(collect_rows(files.read_table(spark, path, table)), [row])


def test_read_links_tolerates_reordered_columns_and_invalid_dates(spark, tmp_path):
    header = ",".join(["note", *reversed(EVIDENCE_LINKS.columns)])
    (tmp_path / "links.csv").write_text(
        f"\N{BOM}{header}\r\nx,007, k,t,2025-02-28,s,a,c,L1\r\nx,,,t,2025-02-30,s,a,c,L2\r\n"
    )
    links = collect_by_key(
        files.read_links(spark, str(tmp_path / "links.csv")), "record_id"
    )
    assert (links["L1"]["claim_value"], links["L1"]["claim_key"]) == ("007", " k")
    assert [links[record_id]["observed_at"] for record_id in ("L1", "L2")] == [
        date(2025, 2, 28),
        None,
    ]


def test_errors_name_missing_files_and_columns(spark, tmp_path):
    (tmp_path / "documents.csv").write_text("doc_id,source,crawled_at,body\n")
    with pytest.raises(DataQualityError, match="domain, title"):
        files.read_documents(spark, str(tmp_path / "documents.csv"))
    with pytest.raises(SPARK_EXCEPTIONS, match="nowhere.csv"):
        files.read_links(spark, str(tmp_path / "nowhere.csv"))


def test_read_labels_accepts_arrays_or_json_strings(spark, tmp_path):
    variants = dict(
        array=["b", " a"], text='["b", " a"]', mixed=["b", 1], word="b", absent=None
    )
    lines = (
        json.dumps(dict(file_id=name, damaged_parts_json=value))
        for name, value in variants.items()
    )
    (tmp_path / "labels.jsonl").write_text("\n \n".join(lines))
    parts = collect_by_key(
        files.read_labels(spark, str(tmp_path / "labels.jsonl")),
        "file_id",
        "damaged_parts",
    )
    assert parts == dict(
        array=["b", " a"], text=["b", " a"], mixed=None, word=None, absent=None
    )


@pytest.mark.parametrize("line", ['{"file_id": ', "{} {}", "[{}]", "{'file_id': 1}"])
def test_malformed_json_line_raises_with_file_name(spark, tmp_path, line):
    (tmp_path / "labels.jsonl").write_text(f"{{}}\n{line}\n")
    with pytest.raises(SPARK_EXCEPTIONS, match="malformed JSON line in .*labels.jsonl"):
        files.read_labels(spark, str(tmp_path / "labels.jsonl")).count()


def test_open_objects_returns_only_requested_files_within_bucket(spark, tmp_path):
    store_dir = tmp_path / "the störe"
    (store_dir / "bucket/folder").mkdir(parents=True)
    for name, content in {
        "bucket/a b%20.jpg": b"a",
        "bucket/empty": b"",
        "bucket/unwanted": b"u",
        "outside": b"o",
    }.items():
        (store_dir / name).write_bytes(content)
    keys = [
        "a b%20.jpg",
        "a b%20.jpg",
        "empty",
        "absent",
        "empty/x",
        "folder",
        "../outside",
        str(store_dir / "outside"),
        None,
    ]
    requested_df = spark.createDataFrame(
        [("bucket", key) for key in keys], "bucket string, object_key string"
    )
    assert collect_by_key(
        open_objects(spark, str(store_dir), requested_df), "object_key", "content"
    ) == {"a b%20.jpg": b"a", "empty": b""}


def test_http_reads_use_range_requests_and_distinguish_not_found_from_server_errors(
    monkeypatch,
):
    def fake_urlopen(request, timeout):
        status = int(request.full_url[-3:])
        if status >= 400:
            raise HTTPError(request.full_url, status, "made up for the test", {}, None)
        response = io.BytesIO(request.get_header("Range", "the whole file").encode())
        response.status = status
        return response

    def read_range(status):
        return remote_files.make_range_reader("https://a.test")(status, 5, 20, 60)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert [read_range("206"), read_range("404"), read_range("416")] == [
        b"bytes=5-24",
        None,
        b"",
    ]
    assert remote_files.download(
        pa.array(["https://a.test/200", "file:///200"]), 2
    ).to_pylist() == [b"the", None]
    for status in ("200", "503"):
        with pytest.raises(OSError):
            read_range(status)


def test_verify_pin_detects_mismatch_in_each_field(spark, tmp_path):
    content = b"case_id,evidence_type\nC1,text\n"
    (path := tmp_path / "the requirements.csv").write_bytes(content)
    digest = digest_inputs(spark, {"input": str(path), "absent": None})["input"]
    valid_fields = dict(
        sha256=sha256(content).upper(),
        bytes=len(content),
        rows=1,
        columns=("case_id", "evidence_type"),
    )
    verify_pin(spark, str(path), CASE_REQUIREMENTS, Pin(**valid_fields), digest)
    for field, bad_value in dict(
        sha256="0" * 64, bytes=0, rows=0, columns=("case_id",)
    ).items():
        with pytest.raises(DataQualityError, match=f"{field} is"):
            verify_pin(
                spark,
                str(path),
                CASE_REQUIREMENTS,
                Pin(**valid_fields | {field: bad_value}),
                digest,
            )


def test_part_file_digest_depends_on_content_not_file_names(spark, tmp_path):
    folders = dict(
        one=dict(a=b"1", b=b"2"),
        renamed=dict(c=b"2", d=b"1"),
        changed=dict(a=b"1", b=b"3"),
    )
    for folder, parts in folders.items():
        (tmp_path / folder).mkdir()
        for name, content in parts.items():
            (tmp_path / folder / name).write_bytes(content)
    digests = digest_inputs(spark, {name: str(tmp_path / name) for name in folders})
    assert (
        digests["one"]["sha256"]
        == digests["renamed"]["sha256"]
        != digests["changed"]["sha256"]
    )


def test_releases_are_published_atomically(spark, output):
    assert current_release(spark, output) is None
    new_release(spark, output).write(
        parquet={"main": spark.range(3)}, csv={"optional": spark.range(0)}
    ).publish("first")
    with pytest.raises(SPARK_EXCEPTIONS):
        failing_df = spark.range(1).selectExpr("string(raise_error('disk full')) AS id")
        new_release(spark, output).write(
            parquet={"main": spark.range(9), "other": failing_df}
        ).publish("failed")
    published = current_release(spark, output)
    assert (
        published.manifest["job"],
        published.table("main").count(),
        published.table("optional").count(),
    ) == ("first", 3, 0)

    new_release(spark, output).write(jsonl={"main": spark.range(5)}).publish("second")
    latest = current_release(spark, output)
    assert latest.rows("main") == latest.table("main").count() == 5
    assert not list(Path(str(latest.folder)).glob("optional*"))
