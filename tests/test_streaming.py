"""Tests for streaming jobs across micro-batches, restarts and replays."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from proofmill.cli import main
from proofmill.sources.tables import (
    CLAIMS,
    EVIDENCE_LINKS,
    MODEL_RESPONSES,
    STORED_OBJECTS,
)
from proofmill.streaming import monitors
from proofmill.streaming.live_table import LiveTable
from tests.models import claims, governance, inference
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows

STREAMS = {
    "intake": (CLAIMS, monitors.claim_intake, claims.stream_claim_intake),
    "conflicts": (
        EVIDENCE_LINKS,
        monitors.evidence_conflicts,
        governance.stream_evidence_conflicts,
    ),
    "ledger": (
        MODEL_RESPONSES,
        monitors.response_ledger,
        inference.stream_response_ledger,
    ),
    "errors": (
        MODEL_RESPONSES,
        monitors.model_error_budget,
        inference.stream_model_error_budget,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_out_of_order_input_restarts_and_crash_after_write(
    spark, awkward, tmp_path, output, name
):
    table, create_monitor, compute_expected = STREAMS[name]
    rows = pq.read_table(table.path(awkward))
    shuffled_indices = random.Random(4).sample(range(len(rows)), len(rows))
    (input_dir := tmp_path / "arrivals").mkdir()
    store_args = [STORED_OBJECTS.path(awkward)] if table is CLAIMS else []

    def stage_input_and_create_monitor(part):
        pq.write_table(
            rows.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
        )
        return create_monitor(
            monitors.read_parquet_stream(
                spark, str(input_dir), table, files_per_batch=1
            ),
            *store_args,
            output,
        )

    stage_input_and_create_monitor(0).catch_up()
    monitor = stage_input_and_create_monitor(1)

    def write_then_crash(batch_df, batch_id):
        monitor.on_batch(batch_df, batch_id)
        raise OSError("lost before the checkpoint was written")

    with pytest.raises(StreamingQueryException):
        monitors.Monitor(monitor.changes, monitor.table, write_then_crash).catch_up()
    assert_same_rows(
        collect_rows(stage_input_and_create_monitor(2).catch_up()),
        compute_expected(awkward),
    )


@pytest.mark.parametrize(
    "job, name",
    [
        ("claims", "intake"),
        ("conflicts", "conflicts"),
        ("responses", "ledger"),
        ("model-errors", "errors"),
    ],
)
def test_cli_processes_available_data_and_exits(
    spark, sample, tmp_path, output, job, name
):
    table, _, compute_expected = STREAMS[name]
    (input_dir := tmp_path / "arrivals").mkdir()
    shutil.copyfile(table.path(sample), input_dir / "first.parquet")
    store_args = [STORED_OBJECTS.path(sample)] if table is CLAIMS else []
    assert main([f"watch-{job}", str(input_dir), *store_args, output]) == 0
    assert_same_rows(
        collect_rows(LiveTable.open(spark, output).read(spark)),
        compute_expected(sample),
    )


def test_compaction_keeps_latest_row_per_key_and_bounds_read_amplification(
    spark, output
):
    table = LiveTable(output, "id bigint, version int", ["id"], compact_every=3)
    for batch_id in range(8):
        table.commit(
            spark.range(batch_id, batch_id + 2, 1, 1).selectExpr(
                "id", f"{batch_id} AS version"
            ),
            batch_id,
        )
    assert collect_by_key(table.read(spark), "id", "version") == {
        key: min(key, 7) for key in range(9)
    }
    assert len({Path(path).parent for path in table.read(spark).inputFiles()}) <= 3
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        table.commit(table.read(spark), 0)


def test_tiered_compaction_of_append_only_table_keeps_each_row_exactly_once(
    spark, output
):
    table = LiveTable(output, "id bigint", compact_every=3)
    for batch_id in (*range(9), 8, 9, 10, 11, 11, 12):
        table.commit(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert sorted(collect_by_key(table.read(spark), "id")) == list(range(13))
    assert len({Path(path).parent for path in table.read(spark).inputFiles()}) == 3
