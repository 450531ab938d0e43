"""Evaluate the photo quality rules and the damage model against human labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from proofmill.functions.json_values import is_json, parsed
from proofmill.functions.sql import (
    EMPTY_STRING_ARRAY,
    evaluate_once,
    exprs,
    first_match,
    let,
    quoted,
    struct_of,
)
from proofmill.functions.text import trim_and_drop_blanks
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.inference.damage_reports import FLAGS

LABELLED_FOR_REVIEW = "(usable_for_review IS NOT TRUE OR needs_reshoot IS TRUE)"

_CONFUSION_CELLS = (
    "true_positive",
    "false_positive",
    "true_negative",
    "false_negative",
)


def _outcome(is_match: str, predicted: str, labelled: str) -> str:
    return first_match(
        {
            "true_positive": is_match,
            "false_positive": predicted,
            "false_negative": labelled,
        },
        "true_negative",
    )


def _flag_outcome(predicted: str, labelled: str) -> str:
    return _outcome(f"{predicted} AND {labelled}", predicted, labelled)


def _overlap_outcome(column: str) -> str:
    """Build a SQL expression that classifies the overlap between predicted and labelled values.

    Any overlap is a true positive. Disjoint, non-empty sets count only as a false positive.
    """

    def normalize(array_expr: str) -> str:
        return f"transform({trim_and_drop_blanks(array_expr)}, item -> lower(item))"

    json_column = f"{column}_json"
    predicted = f"array_except({normalize(f'predicted.{column}')}, array('unknown', 'none_visible'))"
    labelled = normalize(
        f"coalesce(if({is_json(json_column)}, {parsed(json_column, 'array<string>')}, NULL), {EMPTY_STRING_ARRAY})"
    )
    outcome = _outcome(
        "arrays_overlap(guesses, labels)", "size(guesses) > 0", "size(labels) > 0"
    )
    return let("guesses", predicted, let("labels", labelled, outcome))


def build_confusion_report(
    labels: DataFrame, predictions: DataFrame, outcomes: Mapping[str, str]
) -> DataFrame:
    """Return one row of confusion counts, precision, recall and F1 per metric, in a single pass over the labels.

    `outcomes` maps each metric name to a SQL expression that returns a confusion matrix cell name.
    The expressions can reference the label columns and the `predicted` struct.
    """
    join_keys = ["claim_id", "file_id"]
    joined = skew_safe_join(
        labels, predictions.selectExpr(*join_keys, "struct(*) AS predicted"), join_keys
    )
    metrics = ", ".join(
        struct_of(
            metric_name=quoted(name),
            support="count(cells)",
            unmatched_label_count="count(*) - count(cells)",
            **{
                cell: f"count_if(cells[{index}] = '{cell}')"
                for cell in _CONFUSION_CELLS
            },
        )
        for index, name in enumerate(outcomes)
    )
    return (
        evaluate_once(
            joined,
            cells=f"if(predicted IS NULL, NULL, array({', '.join(outcomes.values())}))",
        )
        .agg(*exprs(f"array({metrics}) AS metrics"))
        .selectExpr("inline(metrics)")
        .selectExpr(
            "*",
            "try_divide(true_positive, true_positive + false_positive) AS precision",
            "try_divide(true_positive, true_positive + false_negative) AS recall",
            "try_divide(2 * precision * recall, precision + recall) AS f1",
        )
    )


def evaluate_photo_rules(photos: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate the rule-based review flag against labels marking a photo as unusable or needing a reshoot."""
    outcomes = {
        "photo_quality_needs_review": _flag_outcome(
            "predicted.needs_review", LABELLED_FOR_REVIEW
        )
    }
    return build_confusion_report(
        labels, photos.select("claim_id", "file_id", "needs_review"), outcomes
    )


def evaluate_damage_model(runs: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate the predicted flags, damaged parts and damage types against the labels, including failed runs."""
    array_columns = ("damaged_parts", "damage_types")
    outcomes = {
        **{
            f"photo_damage_{flag}": _flag_outcome(f"predicted.{flag}", flag)
            for flag in FLAGS
        },
        "photo_damage_needs_review": _flag_outcome(
            "predicted.needs_review", LABELLED_FOR_REVIEW
        ),
        **{
            f"photo_damage_{name}_overlap": _overlap_outcome(name)
            for name in array_columns
        },
    }
    return build_confusion_report(
        labels,
        runs.select("claim_id", "file_id", *FLAGS, "needs_review", *array_columns),
        outcomes,
    )
