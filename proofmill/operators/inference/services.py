"""Run a user-supplied OCR engine or vision model over a DataFrame.

Both produce logs in the format that jobs accept as recorded input. Results are materialized to shared
storage before use, so downstream branches and executor loss never repeat a completed call.
"""

import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, wait
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from proofmill.kernels.pixels import Decoder, decode_grey, read_strips
from proofmill.operators.distribution import skew_safe_join, ensure_parallelism
from proofmill.operators.inference import REQUEST_KEY
from proofmill.operators.inference.ocr import ocr_documents
from proofmill.operators.inference.prompts import SYSTEM_MESSAGE, reply_schema
from proofmill.scratch import materialize, scratch_path
from proofmill.sources.filesystem import SharedPath
from proofmill.sources.journal import JournalEntry, read_journal
from proofmill.sources.objects import select_bucket_objects, disable_broadcast
from proofmill.sources.tables import MODEL_RESPONSES
from proofmill.workers import EngineResources, is_local, cache_per_worker


@dataclass(frozen=True)
class ModelSettings:
    """Model and request configuration. Concurrency is limited to `tasks` times `calls_per_task` calls.

    Each task checkpoints its responses after at most `requests_per_task` calls, which bounds the work lost on failure.
    """

    model: str = "vision-model"
    temperature: float = 0.0
    max_tokens: int = 768
    timeout_seconds: float = 120.0
    tasks: int = 8
    calls_per_task: int = 4
    requests_per_task: int = 1000
    provider: str = "caller"
    model_version: str = "1"
    prompt_version: str = "photo_damage_v1"
    schema_version: str = "photo_damage_v1"

    @property
    def identity(self) -> dict[str, str]:
        """The provider, model and versions that produce a response. Responses are reused only when these match."""
        versions = ("model_version", "prompt_version", "schema_version")
        return {"provider": self.provider, "model_name": self.model} | {
            name: getattr(self, name) for name in versions
        }


@dataclass(frozen=True, kw_only=True)
class CallSettings(ModelSettings):
    """Settings passed to the client on each call, including the system message and the response JSON Schema."""

    system_message: str
    reply_schema: Mapping


OcrEngine = Callable[[bytes], Iterable[tuple[str, float, Sequence[float]]]]
"""Extracts (text, confidence, [x1, y1, x2, y2, ...]) lines from an image file."""

ModelClient = Callable[[str, bytes, CallSettings], str]
"""Returns the model's response to a prompt and an image file. Must be thread-safe."""

_OCR_RESULT_TYPE = pa.struct(
    {
        "failure_reason": pa.string(),
        "detections": pa.list_(
            pa.struct(
                {
                    "text": pa.string(),
                    "confidence": pa.float64(),
                    "corners": pa.list_(pa.float64()),
                }
            )
        ),
    }
)
_CALL_COLUMNS = ("requested_at", "finished_at", "error_code", "raw_response")


def run_ocr(
    scans: DataFrame,
    engine_factory: Callable[[], OcrEngine],
    decoder: Decoder = decode_grey,
    tolerant: bool = False,
    resources: EngineResources = EngineResources(),
) -> DataFrame:
    """Run OCR on each object, using one engine per Python worker, and return OCR lines plus `failure_reason`.

    Every scan produces at least one row, with a null line if it has no text. Undecodable images are not
    sent to the engine. An engine error fails the run, or only that scan if `tolerant` is set. On a cluster,
    the OCR stage requests `resources` through a resource profile.
    """
    get_engine = cache_per_worker(scans.sparkSession, engine_factory)

    def ocr_image(content: bytes) -> tuple:
        try:
            deque(read_strips(content, decoder, upright=False)[1], maxlen=0)
        except ValueError:
            return "image_decode_failed", []
        engine = get_engine()
        try:
            return None, [tuple(line) for line in engine(content)]
        except Exception:
            if not tolerant:
                raise
            return "ocr_engine_failed", []

    def ocr_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array(
                [ocr_image(content.as_py()) for content in batch["content"]],
                _OCR_RESULT_TYPE,
            )
            yield batch.drop_columns("content").append_column("reading", results)

    schema = """bucket string, object_key string, reading struct<failure_reason: string,
        detections: array<struct<text: string, confidence: double, corners: array<double>>>>"""
    scans = ensure_parallelism(
        scans.select("bucket", "object_key", "content"), "object_key"
    )
    lines = (
        (scans.coalesce(resources.engines) if resources.engines else scans)
        .mapInArrow(
            ocr_batches,
            schema,
            profile=None if is_local(scans.sparkSession) else resources.profile(),
        )
        .selectExpr("*", "posexplode_outer(reading.detections) AS (position, line)")
        .selectExpr(
            "object_key",
            "bucket",
            "coalesce(position, 0) AS line_no",
            "line.*",
            "reading.failure_reason",
        )
    )
    return materialize(lines, "ocr-lines")


def build_scan_documents(lines: DataFrame) -> DataFrame:
    """Build one document per scan from `run_ocr` output, with the failure reason for unreadable scans."""
    failures = lines.where("failure_reason IS NOT NULL").selectExpr(
        "bucket", "object_key", "failure_reason AS cause"
    )
    documents = ocr_documents(lines).drop("lines")
    return documents.join(failures, ["bucket", "object_key"], "left").selectExpr(
        *(
            f"coalesce(cause, {name}) AS {name}" if name == "failure_reason" else name
            for name in documents.columns
        )
    )


def attach_images(
    requests: DataFrame,
    objects: DataFrame,
    bucket: str,
    hash_column: str = "input_sha256",
) -> DataFrame:
    """Join each request to its `image` on `object_key`. Fail if the image no longer matches the recorded hash."""
    error_message = "concat('the stored bytes of ', object_key, ' no longer match their recorded hash')"
    return (
        skew_safe_join(
            requests,
            disable_broadcast(select_bucket_objects(objects, bucket)),
            "object_key",
        )
        .where(f"assert_true(sha256 <=> {hash_column}, {error_message}) IS NULL")
        .selectExpr(*requests.columns, "content AS image")
    )


class _BatchCaller:
    """Runs one batch of model calls, each on its own thread so that a hung call can be abandoned.

    A call holds its concurrency slot until the client returns, even after timing out, to avoid adding load to a
    slow server. If timed-out calls hold every slot, the request fails without being sent.
    """

    def __init__(self, client: ModelClient, settings: ModelSettings):
        self._client, self._settings = client, settings
        self._slots = threading.Semaphore(settings.calls_per_task)

    def start(self, task: str, prompt: str, image: bytes) -> tuple[datetime, Future]:
        reply: Future = Future()
        has_slot = self._slots.acquire(timeout=2 * self._settings.timeout_seconds)
        requested_at = datetime.now(UTC)
        if has_slot:
            threading.Thread(
                target=self._ask, args=(reply, task, prompt, image), daemon=True
            ).start()
        else:
            reply.set_result((requested_at, "no_free_slot", None))
        return requested_at, reply

    def outcome(self, requested_at: datetime, reply: Future) -> tuple:
        deadline = requested_at + timedelta(seconds=self._settings.timeout_seconds)
        wait([reply], (deadline - datetime.now(UTC)).total_seconds())
        met_deadline = reply.done() and reply.result()[0] <= deadline
        return requested_at, *(
            reply.result() if met_deadline else (deadline, "timeout", None)
        )

    def drain(self) -> None:
        """Wait for timed-out calls before the next batch starts. Give up if none finishes within the timeout."""
        all(
            self._slots.acquire(timeout=self._settings.timeout_seconds)
            for _ in range(self._settings.calls_per_task)
        )

    def _ask(self, reply: Future, task: str, prompt: str, image: bytes) -> None:
        settings = CallSettings(
            **vars(self._settings),
            system_message=SYSTEM_MESSAGE,
            reply_schema=reply_schema(task),
        )
        try:
            result = (
                None,
                self._client(prompt, image, settings).encode(errors="replace").decode(),
            )
        except Exception as error:
            result = (
                "timeout" if isinstance(error, TimeoutError) else type(error).__name__
            ), None
        reply.set_result((datetime.now(UTC), *result))
        self._slots.release()


def _send_batch(requests: Iterable[dict], caller: _BatchCaller) -> list[dict]:
    """Send the requests and return one log row for each. Only images for in-flight calls stay in memory."""
    pending = []
    for request in requests:
        call = caller.start(
            request["task"], request.pop("prompt_text"), request.pop("image")
        )
        pending.append((request | {"response_id": uuid.uuid4().hex}, call))
    return [
        row | dict(zip(_CALL_COLUMNS, caller.outcome(*call))) for row, call in pending
    ]


def prompt_model(
    requests: DataFrame,
    client_factory: Callable[[], ModelClient],
    settings: ModelSettings = ModelSettings(),
    journal_dir: str | None = None,
) -> DataFrame:
    """Send each request's `prompt_text` and `image` to the model and return exactly one log row per request.

    The request key and `attempt` are copied from the request, so response content can never associate
    a response with the wrong file. Failed or timed-out calls produce a row with no response text.

    Requests are staged in batches and sent by one Spark job of `settings.tasks` tasks, with no further
    shuffle. Each task checkpoints a batch's responses as soon as it completes, and task retries skip
    checkpointed batches. With `journal_dir`, responses persist after the run, even if it is interrupted.
    """
    spark = requests.sparkSession
    log_uri = SharedPath(
        spark,
        (
            f"{journal_dir}/{uuid.uuid4().hex}"
            if journal_dir
            else scratch_path(spark, "model-calls")
        ),
    ).uri
    model_inputs = requests.select(*REQUEST_KEY, "attempt", "prompt_text", "image")
    staged = materialize(
        model_inputs, "model-requests", rows_per_file=settings.requests_per_task
    )
    log_schema = to_arrow_schema(StructType.fromDDL(MODEL_RESPONSES.schema))

    def send_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in record_batches
            for i in range(len(batch))
        )
        for batch_id, batch_requests in groupby(rows, itemgetter("lot")):
            if not (entry := JournalEntry(f"{log_uri}/{batch_id}")).exists():
                caller = _BatchCaller(client_factory(), settings)
                entry.write(
                    pa.Table.from_pylist(
                        _send_batch(batch_requests, caller), log_schema
                    )
                )
                caller.drain()
            yield pa.record_batch({"lot": [batch_id]})

    batched = staged.selectExpr(
        "*", "md5(concat(_metadata.file_name, ':', _metadata.file_block_start)) AS lot"
    )
    batched.coalesce(settings.tasks).mapInArrow(
        send_batches, "lot string"
    ).write.format("noop").mode("append").save()
    return read_journal(spark, log_uri, MODEL_RESPONSES.schema)
