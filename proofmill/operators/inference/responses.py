"""Queries over the model call log."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import exprs, quoted
from proofmill.functions.text import trim_whitespace
from proofmill.operators.distribution import ensure_parallelism
from proofmill.operators.inference import REQUEST_KEY

LATENCY_MS = "(unix_micros(finished_at) - unix_micros(requested_at)) / 1000"


def strip_code_fence(fence_pattern: str) -> str:
    """Build a SQL expression that trims `raw_response` and, if it starts with a code fence, removes pattern matches."""
    trimmed = trim_whitespace("raw_response")
    unfenced = trim_whitespace(
        f"regexp_replace({trimmed}, {quoted(fence_pattern)}, '')"
    )
    return f"if(startswith({trimmed}, '```'), {unfenced}, {trimmed})"


def get_task_responses(call_log: DataFrame, task: str) -> DataFrame:
    """Return the distinct `response_id` and `raw_response` pairs for a task."""
    return ensure_parallelism(
        call_log.filter(f"task = {quoted(task)}").select("response_id", "raw_response"),
        "response_id",
    ).distinct()


def get_latest_responses(call_log: DataFrame, task: str) -> DataFrame:
    """Return the most recently finished call for each request of a task, whether or not it succeeded."""
    latest_expr = "max(struct(finished_at, response_id, requested_at, error_code, raw_response)) AS latest"
    latest_per_request = (
        call_log.filter(f"task = {quoted(task)}")
        .groupBy(*REQUEST_KEY[1:])
        .agg(*exprs(latest_expr))
    )
    return latest_per_request.select(*REQUEST_KEY[1:], "latest.*")
