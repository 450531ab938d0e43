"""Streaming jobs for claim intake, evidence conflicts, model responses and the model error budget.

None uses a watermark, because a link or call may arrive months late and must still be counted.
State therefore grows with the number of keys, which is why the recommended session settings use
the RocksDB state store.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from proofmill.functions.sql import exprs
from proofmill.operators.claims.materials import (
    compute_intake_states,
    validate_locators,
)
from proofmill.operators.inference import REPORT_TASK, REQUEST_KEY
from proofmill.operators.inference.damage_reports import parse_damage_reports
from proofmill.operators.inference.responses import LATENCY_MS
from proofmill.scratch import scratch_scope
from proofmill.sources.files import Source
from proofmill.sources.objects import open_objects
from proofmill.sources.tables import Table
from proofmill.streaming.live_table import LiveTable

_INTAKE_SCHEMA = """claim_id string, material_count bigint, refused_count bigint, absent_count bigint,
    photo_count bigint, document_count bigint, intake_state string"""


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern using the table's schema."""
    reader = spark.readStream.schema(table.schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


@dataclass(frozen=True)
class Monitor:
    """A streaming DataFrame and its sink table.

    The checkpoint is stored in the table directory, so restarting with the same output path resumes the query.
    """

    changes: DataFrame
    table: LiveTable
    on_batch: Callable[[DataFrame, int], None]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as `processingTime="1 minute"`. By default, batches run back to back."""
        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            self.on_batch
        )
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.start(checkpointLocation=f"{self.table.folder}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read(self.changes.sparkSession)


def _create_upsert_monitor(
    changes: DataFrame, output: str, *key_columns: str
) -> Monitor:
    table = LiveTable(output, ", ".join(map(" ".join, changes.dtypes)), key_columns)
    return Monitor(changes, table, table.commit)


def claim_intake(claims: DataFrame, store: Source, output: str) -> Monitor:
    """Validate each incoming claim's materials to detect incomplete packets before OCR or model inference."""
    table = LiveTable(output, _INTAKE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            objects = open_objects(
                batch_df.sparkSession,
                store,
                validate_locators(batch_df).filter("locator_valid"),
            )
            table.commit(compute_intake_states(batch_df, objects), batch_id)

    return Monitor(claims, table, process_batch)


def evidence_conflicts(links: DataFrame, output: str) -> Monitor:
    """Track facts that have conflicting values across a case's evidence links."""
    facts = (
        links.filter("case_id != '' AND claim_key != '' AND claim_value != ''")
        .groupBy("case_id", "claim_key")
        .agg(*exprs("collect_set(claim_value) AS asserted"))
    )
    conflicts = facts.filter("size(asserted) > 1").selectExpr(
        "case_id",
        "claim_key",
        "bigint(size(asserted)) AS distinct_values",
        "array_join(sort_array(asserted), ', ') AS claim_values",
    )
    return _create_upsert_monitor(conflicts, output, "case_id", "claim_key")


def response_ledger(responses: DataFrame, output: str) -> Monitor:
    """Track the latest call per request, so a restarted job retries only unanswered requests."""
    ledger = (
        responses.selectExpr(
            *REQUEST_KEY,
            "response_id",
            "finished_at",
            "raw_response IS NOT NULL AS answered",
        )
        .dropDuplicates(["response_id"])
        .groupBy(*REQUEST_KEY)
        .agg(
            *exprs(
                "max(struct(finished_at, response_id, answered)) AS latest",
                "count(*) AS calls",
                "count_if(NOT answered) AS failed_calls",
            )
        )
        .select(
            *REQUEST_KEY,
            "latest.response_id",
            "latest.finished_at",
            "calls",
            "failed_calls",
            "latest.answered",
        )
    )
    return _create_upsert_monitor(ledger, output, *REQUEST_KEY)


def model_error_budget(responses: DataFrame, output: str) -> Monitor:
    """Aggregate the damage model's failures, parse errors and latency by UTC request date."""
    daily_metrics = (
        parse_damage_reports(responses.filter(f"task = '{REPORT_TASK}'"))
        .selectExpr(
            "response_id",
            "status",
            "date_from_unix_date(int(floor(unix_seconds(requested_at) / 86400))) AS request_day",
            f"{LATENCY_MS} AS latency_ms",
        )
        .dropDuplicates(["response_id"])
        .groupBy("request_day")
        .agg(
            *exprs(
                "count(*) AS calls",
                *(
                    f"count_if(status = '{status}') AS {status}_calls"
                    for status in ("success", "parse_error", "failed")
                ),
                "count_if(status != 'success') / count(*) AS error_rate",
                "avg(latency_ms) AS mean_latency_ms",
                "max(latency_ms) AS max_latency_ms",
            )
        )
    )
    return _create_upsert_monitor(daily_metrics, output, "request_day")
