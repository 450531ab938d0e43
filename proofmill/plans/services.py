"""Provide jobs with OCR lines and model responses from recorded logs or live services."""

import hashlib
import json
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from proofmill.kernels.pixels import Decoder, decode_grey
from proofmill.operators.inference import REQUEST_KEY
from proofmill.operators.inference.responses import get_latest_responses
from proofmill.operators.inference.services import (
    ModelClient,
    ModelSettings,
    OcrEngine,
    attach_images,
    prompt_model,
    run_ocr,
)
from proofmill.scratch import materialize_with_metric
from proofmill.sources.files import Source, read_table
from proofmill.sources.journal import empty_dataframe, read_journal
from proofmill.sources.tables import MODEL_RESPONSES, OCR_LINES, Table
from proofmill.workers import EngineResources


def _read_log(spark: SparkSession, log: Source | None, table: Table) -> DataFrame:
    return (
        empty_dataframe(spark, table.schema)
        if log is None
        else read_table(spark, log, table)
    )


@dataclass(frozen=True)
class Services:
    """OCR and model access backed by recorded logs, live services, or both.

    A live service is called only for results missing from the logs. The factories run on the executors:
    `ocr_engine` once per Python worker, and `model_client` once per batch of requests. If `call_journal` is set,
    live model calls are appended to it and treated as recorded in later runs with the same model and versions.
    """

    ocr_log: Source | None = None
    response_log: Source | None = None
    ocr_engine: Callable[[], OcrEngine] | None = None
    model_client: Callable[[], ModelClient] | None = None
    model: ModelSettings = ModelSettings()
    call_journal: str | None = None
    decoder: Decoder = decode_grey
    ocr_resources: EngineResources = EngineResources()

    @property
    def _own_journal(self) -> str | None:
        """The journal subdirectory for this model identity, or None if no journal is configured."""
        digest = hashlib.sha256(
            json.dumps(self.model.identity, sort_keys=True).encode()
        ).hexdigest()
        return self.call_journal and f"{self.call_journal}/model-{digest[:32]}"

    def ocr_lines(
        self, objects: DataFrame, scans: DataFrame, tolerant: bool = False
    ) -> DataFrame:
        """Return the recorded OCR lines and, if an engine is configured, new lines for `scans` missing from the log."""
        if self.ocr_log is None and self.ocr_engine is None:
            raise ValueError("this job needs an OCR log or an OCR engine")
        recorded = _read_log(objects.sparkSession, self.ocr_log, OCR_LINES)
        if self.ocr_engine is None:
            return recorded
        join_keys = ["bucket", "object_key"]
        pending = (
            scans.select(*join_keys)
            .distinct()
            .join(recorded.select(*join_keys).distinct(), join_keys, "left_anti")
        )
        scans = objects.join(pending, join_keys, "left_semi")
        lines = run_ocr(
            scans, self.ocr_engine, self.decoder, tolerant, self.ocr_resources
        )
        return recorded.unionByName(lines.drop("failure_reason"))

    def recorded_responses(self, spark: SparkSession) -> DataFrame:
        """Return the model calls previously recorded in the response log and the call journal."""
        if (
            self.response_log is None
            and self.model_client is None
            and self.call_journal is None
        ):
            raise ValueError("this job needs a response log or a model client")
        recorded = _read_log(spark, self.response_log, MODEL_RESPONSES)
        if self.call_journal:
            recorded = recorded.unionByName(
                read_journal(spark, self._own_journal, MODEL_RESPONSES.schema)
            )
        return recorded

    def ask(self, requests: DataFrame, objects: DataFrame, bucket: str) -> DataFrame:
        """Send each request to the model with the verified bytes at its `object_key`, and return response log rows."""
        requests, request_count = materialize_with_metric(
            requests, "questions", "count(*)"
        )
        requests_per_task = min(
            self.model.requests_per_task,
            math.ceil(request_count / self.model.tasks) or 1,
        )
        model = replace(self.model, requests_per_task=requests_per_task)
        return prompt_model(
            attach_images(requests, objects, bucket),
            self.model_client,
            model,
            self._own_journal,
        )

    def responses(
        self, task: str, requests: DataFrame, objects: DataFrame, bucket: str
    ) -> DataFrame:
        """Return the response log, calling the model once per request whose latest response is missing or failed."""
        recorded = self.recorded_responses(requests.sparkSession)
        if self.model_client is None:
            return recorded
        completed = get_latest_responses(recorded, task).filter(
            "raw_response IS NOT NULL"
        )
        pending = requests.join(completed, list(REQUEST_KEY[1:]), "left_anti")
        return recorded.unionByName(
            self.ask(
                pending.selectExpr("*", f"'{task}' AS task", "1 AS attempt"),
                objects,
                bucket,
            )
        )
