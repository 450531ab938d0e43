"""Verify inputs against their pinned checksums, sizes, row counts and columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from proofmill.errors import DataQualityError
from proofmill.functions.arrow import kernel_column
from proofmill.functions.sql import exprs, quoted
from proofmill.kernels.remote_files import digest_files
from proofmill.operators.digests import (
    with_address,
    differing_nodes,
    differing_objects,
    build_merkle_tree,
)
from proofmill.operators.quality import require_empty, union_by_name
from proofmill.scratch import materialize, scratch_scope
from proofmill.sources.files import Source, read_raw
from proofmill.sources.objects import hash_folder
from proofmill.sources.releases import Release, require_release
from proofmill.sources.tables import Table


@dataclass(frozen=True)
class Pin:
    """The expected properties of an input. Only the fields that are set are verified.

    `parts` is the output directory of the release that pinned the input's part files. When it is set, a mismatch
    reports which files changed.
    """

    sha256: str | None = None
    bytes: int | None = None
    rows: int | None = None
    columns: Sequence[str] | None = None
    parts: str | None = None


def digest_inputs(
    spark: SparkSession, sources: Mapping[str, Source | None]
) -> dict[str, dict]:
    """Return the `path`, `bytes` and `sha256` of each path-based source, hashing files on the executors.

    A single file uses its own SHA-256. Multiple part files use a hash of their sorted digests,
    aggregated in two stages so that no task has to collect them all.
    """
    paths = {
        name: source for name, source in sources.items() if isinstance(source, str)
    }
    if not paths:
        return {}
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = union_by_name(
        *(
            reader.load(path).selectExpr(f"{quoted(name)} AS name", "path")
            for name, path in paths.items()
        )
    )
    agg_exprs = exprs(
        "sum(bytes) AS bytes",
        "if(count(*) = 1, min(sha256), sha2(array_join(sort_array(collect_list(sha256)), ''), 256)) AS sha256",
    )
    digests = (
        files.withColumn(
            "file", kernel_column(digest_files, "bytes bigint, sha256 string", "path")
        )
        .selectExpr("name", "file.*", "left(file.sha256, 3) AS branch")
        .groupBy("name", "branch")
        .agg(*agg_exprs)
        .groupBy("name")
        .agg(*agg_exprs)
    )
    return {
        row.name: {"path": paths[row.name], "bytes": row.bytes, "sha256": row.sha256}
        for row in digests.collect()
    }


def require_expected(actual: Mapping, expected: Mapping, input_name: str) -> None:
    """Raise a `DataQualityError` listing all mismatches if any expected value differs from the actual one."""
    mismatches = [
        f"{name} is {actual.get(name)!r}, not {value!r}"
        for name, value in expected.items()
        if actual.get(name) != value
    ]
    if mismatches:
        raise DataQualityError(
            f"{input_name} differs from its pins: {'; '.join(mismatches)}"
        )


def compare_with_pin(
    hashed_objects: DataFrame, pinned_release: Release
) -> tuple[DataFrame, DataFrame]:
    """Compare hashed objects with a published Merkle tree and return the differing nodes and objects."""
    depth = pinned_release.manifest["depth"]
    actual_objects = materialize(with_address(hashed_objects), "objects")
    nodes = materialize(
        differing_nodes(
            pinned_release.table("tree"), build_merkle_tree(actual_objects, depth)
        ),
        "differing-nodes",
    )
    return nodes, differing_objects(
        pinned_release.table("objects"), actual_objects, nodes, depth
    )


def verify_pin(
    spark: SparkSession, source: Source, table: Table, pin: Pin, digest: Mapping
) -> None:
    """Raise an error if the source does not match the pin. `digest` is the source's entry from `digest_inputs`."""
    if pin.parts is not None:
        with scratch_scope(spark):
            _, changed_parts = compare_with_pin(
                hash_folder(spark, source), require_release(spark, pin.parts)
            )
            require_empty(
                changed_parts.select("bucket", "object_key", "difference"),
                f"parts of {table.name} have changed",
            )
    expected = {"sha256": pin.sha256 and pin.sha256.lower(), "bytes": pin.bytes}
    require_expected(
        digest,
        {name: value for name, value in expected.items() if value is not None},
        table.name,
    )
    if pin.columns is not None:
        require_expected(
            {"columns": read_raw(spark, source, table).columns},
            {"columns": list(pin.columns)},
            table.name,
        )
    if pin.rows is not None:
        require_expected(
            {"rows": read_raw(spark, source, table).count()},
            {"rows": pin.rows},
            table.name,
        )
