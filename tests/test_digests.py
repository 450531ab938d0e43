"""Digest trees over stores and part files, and bucket digests over tables. The tampering is made up for the tests."""

import pytest

from proofmill.cli import main
from proofmill.errors import DataQualityError
from proofmill.operators import digests
from proofmill.plans import store_pin
from proofmill.sources.objects import hash_store
from proofmill.sources.pins import Pin, compare_with_pin, verify_pin
from proofmill.sources.releases import current_release
from proofmill.sources.tables import CASE_REQUIREMENTS, STORED_OBJECTS
from tests.models.stores import build_merkle_tree
from tests.support.builders import create_df, sha256, stored
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from tests.support.plans import count_shuffled_rows


def test_pin_diff_is_limited_to_merkle_paths_of_differing_objects(spark, output):
    files = {f"file{n}": b"%d" % n for n in range(3000)}
    pin_release = store_pin.pin(
        spark, create_df(spark, STORED_OBJECTS, stored("b", files)), output
    )
    modified_df = create_df(
        spark, STORED_OBJECTS, stored("b", files | dict(file1=b"2", extra=b""))[:0:-1]
    ).repartition(3)
    node_diff_df, object_diff_df = compare_with_pin(
        hash_store(spark, modified_df), pin_release
    )
    expected = dict(file0="missing", file1="changed", extra="unexpected")
    assert {
        row.object_key: row.difference for row in object_diff_df.collect()
    } == expected
    assert 4 <= count_shuffled_rows(object_diff_df, "object_key") < 30
    assert collect_by_key(node_diff_df, "prefix").keys() == {
        sha256(f"b/{key}".encode())[:n] for key in expected for n in range(4)
    }


def test_directory_merkle_tree_matches_reference_and_strict_verify_reports_changes(
    spark, tmp_path, output, capsys
):
    objects = stored("one", {"a b%20": b"1", "deep/er/_empty": b""}) + stored(
        "twö", {".hidden": b"1"}
    )
    for row in objects:
        (path := tmp_path / "store" / row["bucket"] / row["object_key"]).parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_bytes(row["content"])
    assert main(["store-pin", f"{tmp_path}/store", output, "--depth", "2"]) == 0
    pin_release = current_release(spark, output)
    assert_same_rows(
        collect_rows(pin_release.table("tree")), build_merkle_tree(objects, 2)
    )
    assert (
        pin_release.manifest["root"]["digest"]
        == build_merkle_tree(objects, 2)[0]["digest"]
    )
    path.write_bytes(b"2")
    assert (
        main(
            ["store-verify", f"{tmp_path}/store", output, f"{output}-check", "--strict"]
        )
        == 1
    )
    assert "'.hidden', 'difference': 'changed'" in capsys.readouterr().err


def test_verify_pin_reports_changed_part_file(spark, tmp_path, output):
    (table_dir := tmp_path / "requirements.parquet").mkdir()
    for part in range(3):
        (table_dir / f"part-{part}").write_bytes(b"rows")
    store_pin.pin(spark, str(table_dir), output, depth=1, as_files=True)
    (table_dir / "part-1").write_bytes(b"other rows")
    with pytest.raises(
        DataQualityError,
        match=r"\[{'bucket': '', 'object_key': 'part-1', 'difference': 'changed'}]",
    ):
        verify_pin(spark, str(table_dir), CASE_REQUIREMENTS, Pin(parts=output), {})


def test_tree_depth_scales_with_object_count():
    assert [
        digests.choose_tree_depth(object_count)
        for object_count in (0, 4 * 10**8, 10**9, 10**12)
    ] == [3, 3, 4, 6]


def test_table_diff_keeps_only_differing_buckets(spark):
    left_df = spark.range(50_000).selectExpr("id AS key", "string(id % 10) AS value")
    right_df = (
        left_df.filter("key != 1")
        .selectExpr("key", "if(key = 2, NULL, value) AS value")
        .union(left_df.filter("key = 3"))
    )
    left_rows, right_rows = (
        collect_rows(df)
        for df in digests.filter_differing_buckets(left_df, right_df, ["key"])
    )
    assert len(left_rows) < 20 and [
        row["key"] for row in left_rows if row not in right_rows
    ] == [1, 2]
    assert [row["key"] for row in right_rows].count(3) == 2
