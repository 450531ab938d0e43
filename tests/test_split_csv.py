"""Compare parallel CSV reads with Spark's built-in single-task read of each file. Edge-case files are synthetic."""

import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from proofmill.sources.split_csv import READ_OPTIONS, read_csv
from tests.support.compare import assert_same_rows, collect_rows

CSV_FRAGMENTS = [
    "a",
    " ",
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
    "😀",
    '",\n"',
    "null",
]


def to_csv_text(line_terminator, num_rows=400):
    rng, buffer = random.Random(2), io.StringIO()
    rows = [
        [
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice((0, 1, 5, 200))))
            for _ in range(3)
        ]
        for _ in range(num_rows)
    ]
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [["id", "a,b", "Note.1"], *rows, [], ["last", "", "row"]]
    )
    return buffer.getvalue()


def count_nonempty_partitions(df):
    return df.selectExpr("spark_partition_id()").distinct().count()


@pytest.mark.parametrize(
    "text, split_bytes",
    [
        (to_csv_text("\n"), 97),
        ("\N{BOM}" + to_csv_text("\r\n").rstrip(), 1000),
        (to_csv_text("\r\n", 4), 5),
    ],
    ids=["feeds", "returns", "tiny"],
)
def test_split_read_uses_multiple_partitions_and_matches_spark_reader(
    spark, tmp_path, text, split_bytes
):
    (path := tmp_path / "the table.csv").write_bytes(text.encode())
    df = read_csv(spark, str(path), split_bytes)
    assert_same_rows(
        collect_rows(df), collect_rows(spark.read.csv(str(path), **READ_OPTIONS))
    )
    assert count_nonempty_partitions(df) > 1


@pytest.mark.parametrize(
    "line", ['a 5" nail,b,c\n', "mixed,line,ends\r\n", "reserved,￿,c\n"]
)
def test_ambiguous_quotes_or_line_endings_fall_back_to_single_partition(
    spark, tmp_path, line
):
    (path := tmp_path / "table.csv").write_bytes(
        ("a,b,c\n" + (line + '"x\ny",2,3\n') * 40).encode()
    )
    df = read_csv(spark, str(path), 100)
    assert (len(df.collect()), count_nonempty_partitions(df)) == (80, 1)


@pytest.mark.parametrize(
    "second, problem", [("b,a\n1,2\n", "headers"), ("a,b\n1,2,3\n", "MALFORMED")]
)
def test_read_fails_on_header_mismatch_or_extra_field(spark, tmp_path, second, problem):
    (tmp_path / "one.csv").write_text("a,b\n" + "1,2\n" * 50)
    (tmp_path / "two.csv").write_text(second)
    with pytest.raises((PySparkException, Py4JJavaError), match=problem):
        read_csv(spark, str(tmp_path), 64).collect()
