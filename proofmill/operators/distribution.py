"""Joins, pair generation and row numbering that stay evenly distributed across tasks under key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from proofmill.functions.sql import MAX_BIGINT, exprs
from proofmill.scratch import materialize, materialize_with_metric

TILE_ROWS = 256
"""The average number of rows per side in one cell of a tiled join."""

_SPLIT_BYTES = 128 * 1024 * 1024
_COSTLY_TASK_BYTES = 4 * 1024 * 1024
_MAX_TASK_WAVES = 32


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_scan_bytes(rows: DataFrame, column: str | None = None) -> int:
    """Return the planner's size estimate for a DataFrame's scans, optionally only those containing `column`."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        int(scan.stats().sizeInBytes())
        for scan in scans
        if not column or column in scan.schema().fieldNames()
    )


def estimate_expensive_tasks(rows: DataFrame) -> int:
    """Estimate the task count for compute-heavy work, as a multiple of the core count that keeps tasks short."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    scan_bytes = estimate_scan_bytes(rows)
    tasks = (
        scan_bytes / _COSTLY_TASK_BYTES
        if scan_bytes < MAX_BIGINT
        else get_shuffle_partitions(rows)
    )
    return cores * min(max(math.ceil(tasks / cores), 1), _MAX_TASK_WAVES)


def ensure_parallelism(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition an input that is too small, and has too few files, to use every core.

    Larger inputs are already parallel and are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        estimate_scan_bytes(rows) < cores * _SPLIT_BYTES
        and len(rows.inputFiles()) < cores
    )
    return rows.repartition(cores, *partition_columns) if needs_repartition else rows


def repartition_expensive_rows(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition rows that are expensive to process, scaling the partition count with the size of the source tables.

    Useful after a join, where adaptive query execution (AQE) coalesces partitions by compressed size alone.
    """
    return rows.repartition(estimate_expensive_tasks(rows), *partition_columns)


def repartition_expensive_scan(
    rows: DataFrame, column: str, *partition_columns: str
) -> DataFrame:
    """Repartition rows whose `column` takes much longer to process than to read.

    Spark splits a scan by compressed size, so expensive rows may end up in a few splits regardless of the file count.
    A scan with many splits per core balances itself and is not shuffled, nor is a column loaded inside the tasks.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if 0 < estimate_scan_bytes(rows, column) < cores * _MAX_TASK_WAVES * _SPLIT_BYTES:
        return repartition_expensive_rows(rows, *partition_columns)
    return ensure_parallelism(rows, *partition_columns)


def skew_safe_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed on one key (or null), to a `table` with few rows per key.

    AQE splits a skewed join partition only if both sides were shuffled specifically for that join
    and no downstream step relies on its partitioning. An aggregation on the same key immediately
    before or after silently disables this. Adding the key's hash as a join key gives the join its
    own partitioning, so the split always applies. Spark still broadcasts a side that is small
    enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if any(
        rows.schema[key].dataType.simpleString()
        != table.schema[key].dataType.simpleString()
        for key in keys
    ):
        raise TypeError(
            f"the keys {keys} must have the same types on both sides, or their hashes would differ"
        )
    key_hash = f"hash({', '.join(keys)}) AS _key_hash"
    joined = rows.selectExpr("*", key_hash).join(
        table.selectExpr("*", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def tile_count(rows: str, tile_rows: int = TILE_ROWS) -> str:
    """Return a SQL expression for the number of tiles in a group of size `rows`."""
    return f"CAST(({rows} + {tile_rows - 1}) div {tile_rows} AS INT)"


def tile_index(id_column: str, rows: str, tile_rows: int = TILE_ROWS) -> str:
    """Return a SQL expression that hashes `id_column` to a zero-based tile index in a group of size `rows`."""
    return f"CAST(pmod(xxhash64({id_column}), {tile_count(rows, tile_rows)}) AS INT)"


def explode_tiles(rows: str) -> str:
    """Return a SQL generator expression that emits one row per tile in a group of size `rows`."""
    return f"explode(sequence(0, {tile_count(rows)} - 1))"


def tiled_join(
    left: DataFrame, right: DataFrame, block_keys: Sequence[str], id_column: str
) -> DataFrame:
    """Join two tables on `block_keys`, aliased as `l` and `r`. The caller filters the resulting pairs.

    Both tables must have `left_rows` and `right_rows`, the block's size on each side. A large block
    is salted into a grid of cells, each with its own join key, so a task holds at most about
    TILE_ROWS rows per side for each key. A small block is a single cell and is not replicated.
    """
    left_cells = left.selectExpr(
        "*",
        f"{tile_index(id_column, 'left_rows')} AS left_tile",
        f"{explode_tiles('right_rows')} AS right_tile",
    )
    right_cells = right.selectExpr(
        "*",
        f"{explode_tiles('left_rows')} AS left_tile",
        f"{tile_index(id_column, 'right_rows')} AS right_tile",
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so a broadcast is unsafe.
    return (
        left_cells.alias("l")
        .hint("merge")
        .join(right_cells.alias("r"), [*block_keys, "left_tile", "right_tile"])
    )


def tiled_self_join(
    rows: DataFrame, block_keys: Sequence[str], id_column: str, block_rows: str
) -> DataFrame:
    """Self-join on `block_keys`, aliased as `l` and `r`, producing pairs in both orders for the caller to filter.

    As in `tiled_join`, a large block is split into cells, here one per unordered pair of tiles. Both
    sides read the same rows, so they are shuffled only once.
    """
    tiled = rows.selectExpr(
        "*",
        f"{tile_index(id_column, block_rows)} AS tile",
        f"{explode_tiles(block_rows)} AS other",
    )
    cells = tiled.selectExpr(
        "* EXCEPT (other)",
        "least(tile, other) AS low_tile",
        "greatest(tile, other) AS high_tile",
    )
    joined = (
        cells.alias("l")
        .hint("merge")
        .join(cells.alias("r"), [*block_keys, "low_tile", "high_tile"])
    )
    return joined.filter("l.tile != r.tile OR low_tile = high_tile")


def number_rows(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a global row number, starting at 1, without a single-partition sort.

    Rows are range-partitioned and numbered within each partition. The partition sizes, one row per
    partition, then determine each partition's offset.
    """
    partitioned = materialize(
        rows.repartitionByRange(*exprs(*order_by))
        .sortWithinPartitions(*exprs(*order_by))
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        ),
        "ranges",
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*exprs("count(*) AS size", "max(_serial) AS last_serial"))
        .selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - last_serial AS _offset"
        )
    )
    return partitioned.join(offsets, "_range").selectExpr(
        *rows.columns, f"_serial + _offset AS {name}"
    )


def paginate(
    rows: DataFrame,
    group_key: str,
    order_by: Sequence[str],
    page_size: int | None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based `page` column that splits each group into pages of at most `page_size` rows, if set.

    Only oversized groups are sorted and numbered. Pass `sizes` with a precomputed `count` per group to
    skip counting them. `rows` is read more than once.
    """
    if not page_size:
        return rows.selectExpr("*", "0L AS page")
    oversized = (
        (rows.groupBy(group_key).count() if sizes is None else sizes)
        .filter(f"count > {page_size}")
        .select(group_key)
    )
    oversized, oversized_count = materialize_with_metric(
        oversized, "oversized", "count(*)"
    )
    if not oversized_count:
        return rows.selectExpr("*", "0L AS page")
    numbered = number_rows(
        skew_safe_join(rows, oversized, group_key, "left_semi"),
        [group_key, *order_by],
        "_position",
    )
    start_positions = numbered.groupBy(group_key).agg(
        *exprs("min(_position) AS _start")
    )
    paged = skew_safe_join(numbered, start_positions, group_key).selectExpr(
        *rows.columns, f"(_position - _start) div {page_size} AS page"
    )
    return paged.unionByName(
        skew_safe_join(rows, oversized, group_key, "left_anti").selectExpr(
            "*", "0L AS page"
        )
    )
