"""Audit chat logs and repair them into alternating user and assistant messages at minimum edit cost.

Errors are detected and edits applied in Spark SQL. Python receives a two-letter code per message and chooses the edits
(see `turn_edits`). A typical conversation is shuffled once. A very long one is split into pages of about sqrt(n)
messages that are distributed across tasks; only the cost vectors at page boundaries (checkpoints) go to a single task.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from proofmill.functions.sql import exprs, first_match, quoted, struct_of
from proofmill.llm.batches import repartition_by_keys
from proofmill.llm.turn_edits import STATES, EditCosts, ConversationEditor, entry_states
from proofmill.operators.distribution import skew_safe_join, number_rows
from proofmill.scratch import materialize, materialize_with_metric

PAGE_MESSAGES = 1024
ERROR_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *ERROR_TYPES, "illegal", "cost")

_PAGE_KEYS = ["conversation", "page"]
_EDIT_PATH_TYPE = "struct<audit: string, cost: long, exit_state: int, messages: array<struct<source: int, role: string>>>"
_TRIMMED_TEXT_EXPR = f"trim(TRAILING {quoted(' \t\n\v\f\r')} FROM text)"
_ERROR_CODE_EXPR = first_match(
    {
        "b": f"{_TRIMMED_TEXT_EXPR} = ''",
        "d": "seen_earlier",
        "t": " AND ".join(
            f"NOT endswith({_TRIMMED_TEXT_EXPR}, '{terminator}')"
            for terminator in ".!?"
        ),
    },
    "-",
)


def _map_distinct_values(func: Callable, return_type: str, argument: str) -> Column:
    """Apply `func` to each value of a SQL expression. Strings are deduplicated per batch, since most shapes repeat."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def choose_edits(values: pa.Array) -> pa.Array:
        if pa.types.is_nested(values.type):
            return pa.array(map(func, values.to_pylist()), arrow_type)
        encoded = values.dictionary_encode()
        return pa.array(map(func, encoded.dictionary.to_pylist()), arrow_type).take(
            encoded.indices
        )

    return F.arrow_udf(choose_edits, return_type)(F.expr(argument))


def _collect_page_messages(messages: DataFrame) -> DataFrame:
    """Collect each page's sorted messages into `given`, and concatenate their role and error codes into `shape`."""
    codes_expr = f"concat(if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '-'), {_ERROR_CODE_EXPR}) AS letters"
    messages_expr = f"sort_array(collect_list(struct(turn, role, text, seen_earlier, {codes_expr}))) AS given"
    return (
        messages.groupBy(*_PAGE_KEYS, "pages")
        .agg(*exprs(messages_expr))
        .selectExpr("*", "array_join(given.letters, '') AS shape")
    )


def _edit_unpaged(messages: DataFrame, editor: ConversationEditor) -> DataFrame:
    is_duplicate_expr = "row_number() OVER (PARTITION BY conversation, role, text ORDER BY turn) > 1 AS seen_earlier"
    pages = _collect_page_messages(
        messages.repartition("conversation").selectExpr(
            "*", is_duplicate_expr, "0L AS page", "1L AS pages"
        )
    )
    null_boundary_columns = {
        "last_turn": F.lit(None).cast("long"),
        "last_role": F.lit(None).cast("string"),
    }
    return pages.withColumns(
        {
            "walk": _map_distinct_values(editor.walk, _EDIT_PATH_TYPE, "shape"),
            **null_boundary_columns,
        }
    )


def _paginate(messages: DataFrame, page_messages: int) -> DataFrame:
    """Split conversations of `count` messages into pages without collecting a whole conversation in one task."""
    numbered = number_rows(
        messages, ["conversation", "turn", "role", "text"], "position"
    )
    numbered = numbered.selectExpr("*", "unhex(sha2(text, 256)) AS digest")
    dedup_keys = ["conversation", "role", "digest"]
    first_occurrences = materialize(
        numbered.groupBy(*dedup_keys).agg(
            *exprs("min(position) AS first", "count(*) AS copies")
        ),
        "firsts",
    )
    start_positions = first_occurrences.groupBy("conversation").agg(
        *exprs("min(first) AS start")
    )
    page_size_expr = f"greatest({page_messages}, ceil(sqrt(count)))"
    paged_messages = skew_safe_join(
        skew_safe_join(numbered, first_occurrences.where("copies > 1"), dedup_keys),
        start_positions,
        "conversation",
    ).selectExpr(
        "*",
        "(position > first) IS TRUE AS seen_earlier",
        f"(position - start) div {page_size_expr} AS page",
        f"(count - 1) div {page_size_expr} + 1 AS pages",
    )
    return materialize(_collect_page_messages(paged_messages), "pages")


def _scan_pages(
    pages: DataFrame,
    value_expr: str,
    scan_func: Callable,
    element_type: str,
    output: str,
) -> DataFrame:
    """Collect one small value per page, apply `scan_func` per conversation, and explode the results back to pages."""
    page_values = pages.groupBy("conversation").agg(
        *exprs(f"sort_array(collect_list(struct(page, {value_expr} AS own))) AS all")
    )
    results = page_values.withColumn(
        "results", _map_distinct_values(scan_func, f"array<{element_type}>", "all.own")
    )
    exploded = results.selectExpr(
        "conversation", f"posexplode(results) AS (page, {output})"
    )
    return exploded.withColumn("page", F.col("page").cast("long"))


def _edit_paged(pages: DataFrame, editor: ConversationEditor) -> DataFrame:
    """Propagate checkpoints backward, compute each page's edit path from every state, then propagate states forward."""

    def compute_paths_by_state(page: dict) -> list:
        return [editor.walk(page["shape"], state, page["ahead"]) for state in STATES]

    shapes = repartition_by_keys(pages.select(*_PAGE_KEYS, "shape"), *_PAGE_KEYS)
    transfers = shapes.withColumn(
        "transfer", _map_distinct_values(editor.transfer, "array<array<long>>", "shape")
    )
    checkpoints = _scan_pages(
        transfers, "transfer", editor.checkpoints, "array<long>", "ahead"
    )
    edit_paths = repartition_by_keys(
        shapes.join(checkpoints, _PAGE_KEYS), *_PAGE_KEYS
    ).select(
        *_PAGE_KEYS,
        _map_distinct_values(
            compute_paths_by_state, f"array<{_EDIT_PATH_TYPE}>", "struct(shape, ahead)"
        ).alias("walks"),
    )
    edit_paths = materialize(edit_paths, "walks")
    with_entry_state = edit_paths.join(
        _scan_pages(edit_paths, "walks.exit_state", entry_states, "int", "state"),
        _PAGE_KEYS,
    )
    last_message_exprs = (
        f"element_at(given.{name}, -1) AS last_{name}" for name in ("turn", "role")
    )
    page_boundaries = pages.selectExpr(
        "conversation", "page + 1 AS page", *last_message_exprs
    )
    selected_paths = with_entry_state.selectExpr(
        *_PAGE_KEYS, "walks[state] AS walk"
    ).join(page_boundaries, _PAGE_KEYS, "left")
    return pages.join(selected_paths.hint("merge"), _PAGE_KEYS)


def _apply_repairs(pages: DataFrame) -> DataFrame:
    """Count each page's errors, including those at the preceding page boundary, and apply the edit path in `walk`."""
    prev_turn, prev_role = (
        f"if(at = 0, last_{name}, given[at - 1].{name})" for name in ("turn", "role")
    )
    turn_gaps = (
        f"transform(given, (own, at) -> greatest(own.turn - {prev_turn} - 1, 0))"
    )
    role_transitions = f"transform(given, (own, at) -> concat(left({prev_role}, 1), left(own.role, 1)))"
    source_message = "get(given, edit.source)"
    repaired_message = struct_of(
        turn=f"{source_message}.turn",
        role=f"coalesce(edit.role, {source_message}.role)",
        text=f"coalesce({source_message}.text, '')",
    )
    return pages.selectExpr(
        "conversation.conv_id",
        "page",
        "pages",
        f"aggregate({turn_gaps}, 0L, (total, more) -> total + more) AS gaps",
        *(
            f"bigint(size(filter(given, own -> endswith(own.letters, '{error_type[0]}')))) AS {error_type}"
            for error_type in ERROR_TYPES
        ),
        f"bigint(size(filter({role_transitions}, pair -> pair NOT IN ('su', 'ua', 'au')))) AS illegal",
        "walk.cost",
        "walk.audit",
        f"transform(walk.messages, edit -> {repaired_message}) AS messages",
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), page_messages: int = PAGE_MESSAGES
) -> DataFrame:
    """Repair rows of `conv_id`, `turn`, `role` and `text`, ordered by turn (nulls first), then role, then text.

    Returns one row per `conv_id` and `page` (zero-based, out of `pages`); conversations of up to `page_messages` rows
    have one page. Each row holds the repaired `messages` (turn, role, text) and an `audit` string with one letter per
    edit: D (delete), I (insert an empty message), K (keep) or R (reassign the role). Ties between minimum-cost audits
    are broken alphabetically. These metrics can be summed across pages:

    - `gaps`: skipped turn numbers;
    - `blank`, `duplicate`, `truncated`: rows that are whitespace only, repeat an earlier role and text, or do not end
      in one of `.!?`, counted under their first error. Blank and duplicate rows, including exact copies, are always
      deleted;
    - `illegal`: role transitions other than su, ua and au, by role initial;
    - `cost`: the total edit cost.

    A null role or text is treated as empty, and rows with a null id form one conversation. Texts are never truncated,
    so each page must fit in a row. Empty input gives empty output, and other columns are ignored. `turns` is scanned
    at least twice.
    """
    fill_null_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    messages = turns.selectExpr(
        "struct(conv_id) AS conversation", "bigint(turn) AS turn", *fill_null_exprs
    )
    message_counts = (
        turns.groupBy("conv_id")
        .count()
        .selectExpr("struct(conv_id) AS conversation", "count")
    )
    long_conversations, n_long = materialize_with_metric(
        message_counts.where(f"count > {page_messages}"),
        "long-conversations",
        "count(*)",
    )
    editor = ConversationEditor(costs)
    if not n_long:
        return _apply_repairs(_edit_unpaged(messages, editor))
    unpaged = _edit_unpaged(
        skew_safe_join(messages, long_conversations, "conversation", "left_anti"),
        editor,
    )
    paged = _edit_paged(
        _paginate(
            skew_safe_join(messages, long_conversations, "conversation", "inner"),
            page_messages,
        ),
        editor,
    )
    return _apply_repairs(unpaged).unionByName(_apply_repairs(paged))
