"""Pin the contents of an object store or directory with a Merkle tree, and report where a copy differs from the pin."""

from pyspark.sql import SparkSession

from proofmill.operators import digests
from proofmill.operators.quality import require_empty
from proofmill.scratch import scratch_scope
from proofmill.sources.files import Source
from proofmill.sources.objects import hash_folder, hash_store
from proofmill.sources.pins import compare_with_pin
from proofmill.sources.releases import Release, new_release


def pin(
    spark: SparkSession,
    store: Source,
    output: str,
    depth: int | None = digests.DEFAULT_DEPTH,
    as_files: bool = False,
) -> Release:
    """Publish the Merkle `tree` and an `objects` table of sizes and hashes. The root is recorded in the manifest.

    If `depth` is None, it is derived from the object count. With `as_files`, a Parquet table's part files are pinned
    instead of the objects in its rows; such a pin can be used to verify a job's input.
    """
    with scratch_scope(spark):
        hashes = (hash_folder if as_files else hash_store)(spark, store)
        release = new_release(spark, output).write(
            parquet={"objects": digests.with_address(hashes)}
        )
        depth = (
            digests.choose_tree_depth(release.rows("objects"))
            if depth is None
            else depth
        )
        release.write(
            parquet={"tree": digests.build_merkle_tree(release.table("objects"), depth)}
        )
    root = release.table("tree").filter("level = 0").drop("prefix", "level").first()
    return release.publish(
        "store_pin", depth=depth, as_files=as_files, root=root.asDict()
    )


def verify(spark: SparkSession, store: Source, pinned: Release, output: str) -> Release:
    """Compare a store with a pin and publish `differing_nodes` and `differing_objects`, both empty if they match."""
    with scratch_scope(spark):
        hashes = (hash_folder if pinned.manifest["as_files"] else hash_store)(
            spark, store
        )
        nodes, objects = compare_with_pin(hashes, pinned)
        report = new_release(spark, output).write(
            parquet={"differing_nodes": nodes, "differing_objects": objects}
        )
    return report.publish(
        "store_verification",
        pin=str(pinned.folder),
        identical=not report.rows("differing_nodes"),
    )


def require_identical(report: Release) -> None:
    """Raise an error with a sample of the mismatched objects if verification found any differences."""
    if not report.manifest["identical"]:
        message = f"{report.rows('differing_objects')} objects differ from their pin, as {report.folder} lists"
        require_empty(
            report.table("differing_objects").select(
                "bucket", "object_key", "difference"
            ),
            message,
        )
        require_empty(
            report.table("differing_nodes").select("prefix"),
            "the pinned tree and objects disagree",
        )
