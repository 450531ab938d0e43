"""A challenger model, trained on human labels, to compare against the hand-tuned photo quality thresholds."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from proofmill.operators.evidence_graph.evaluation import LABELLED_FOR_REVIEW
from proofmill.operators.photos import QUALITY_PENALTIES
from proofmill.operators.quality import flag_key_conflicts
from proofmill.scratch import materialize_with_metric

_FEATURE_EXPRS = (
    *(f"array_contains(issue_flags, '{issue}')" for issue in QUALITY_PENALTIES),
    "needs_review",
    "quality_score",
    "abs(brightness_mean - 128)",
    "brightness_std",
    "log1p(blur_score)",
    "log1p(least(image_width, image_height))",
)


def build_labelled_examples(photos: DataFrame, labels: DataFrame) -> DataFrame:
    """Build examples from photos with one non-conflicting label. A hash split by claim marks 25% as `held_out`."""
    consistent_labels = (
        flag_key_conflicts(
            labels.selectExpr(
                "struct(claim_id, file_id) AS photo", "* EXCEPT (claim_id, file_id)"
            ),
            "photo",
        )
        .filter("NOT contested")
        .selectExpr("photo.*", f"{LABELLED_FOR_REVIEW} AS label")
    )
    return photos.join(consistent_labels, ["file_id", "claim_id"]).selectExpr(
        "file_id",
        "claim_id",
        "label",
        "round(1 - quality_score, 2) AS rule_score",
        "left(sha2(claim_id, 256), 1) < '4' AS held_out",
        f"array({', '.join(f'coalesce(double({feature}), 0)' for feature in _FEATURE_EXPRS)}) AS measures",
    )


def score_held_out(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training set and predict `review_probability` for the held-out set.

    The features include the rule-based flags, so the model builds on the existing rules. If the
    training set is missing a class, no model is fitted and the probability is constant.
    """
    examples, positive_rate = materialize_with_metric(
        examples, "examples", "avg(if(held_out, NULL, int(label)))"
    )
    probability = f"{float(positive_rate)}D"
    if 0 < positive_rate < 1:
        training = examples.filter("NOT held_out").selectExpr(
            "measures", "double(label) AS label"
        )
        model = LogisticRegression(regParam=0.05, tol=1e-4).fit(
            training.withColumn("features", array_to_vector("measures"))
        )
        terms = (
            f"{weight}D * measures[{index}]"
            for index, weight in enumerate(model.coefficients)
        )
        probability = f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"
    return examples.filter("held_out").selectExpr(
        "file_id",
        "claim_id",
        "label",
        "rule_score",
        f"{probability} AS review_probability",
    )
