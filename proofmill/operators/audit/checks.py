"""Validate project (tender) records before auditing."""

from pyspark.sql import DataFrame

from proofmill.functions.sql import all_matches, evaluate_once, exprs, quoted
from proofmill.functions.text import blank, matches, trim_whitespace
from proofmill.operators.audit import DOCUMENT_TYPES, EVIDENCE_BUCKET
from proofmill.operators.audit.scores import EXACT_SCORE
from proofmill.operators.quality import require_empty


def nest_child_rows(
    projects: DataFrame, child_rows: DataFrame, output_col: str
) -> DataFrame:
    """Collect each project's child rows, such as its bidders, into the sorted array column `output_col`."""
    struct_fields = ", ".join(
        column for column in child_rows.columns if column != "project_id"
    )
    nested = child_rows.groupBy("project_id").agg(
        *exprs(f"sort_array(collect_list(struct({struct_fields}))) AS {output_col}")
    )
    return projects.join(nested, "project_id", "left")


def _is_invalid_id(id_expr: str) -> str:
    return f"NOT {matches(f'upper({trim_whitespace(id_expr)})', '[A-Z][A-Z0-9]*(?:-[A-Z0-9]+)++')}"


def _has_duplicates(array_expr: str) -> str:
    return f"size(array_distinct({array_expr})) < size({array_expr})"


def _summarize_panels(scores: DataFrame) -> DataFrame:
    """Compute each project's min and max score count per expert, and flag invalid scores, names and IDs."""
    trimmed_name = trim_whitespace("expert_name")
    per_expert = scores.groupBy("project_id", "expert_id").agg(
        *exprs(
            "count(*) AS scored",
            "bool_or(score NOT BETWEEN 0 AND 100) AS out_of_range",
            f"min({trimmed_name}) = '' OR min({trimmed_name}) != max({trimmed_name}) AS misnamed",
        )
    )
    return per_expert.groupBy("project_id").agg(
        *exprs(
            "min(scored) AS fewest_scored",
            "max(scored) AS most_scored",
            "bool_or(out_of_range) AS out_of_range",
            "bool_or(misnamed) AS misnamed",
            f"bool_or({_is_invalid_id('expert_id')}) AS bad_expert_id",
        )
    )


def _compute_winners(scores: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute each project's winner from all its scores, and flag scores for unlisted suppliers."""
    bid_keys = ["project_id", "supplier_id"]
    listed_suppliers = projects.selectExpr(
        "project_id",
        "explode(array_distinct(suppliers.supplier_id)) AS supplier_id",
        "true AS listed",
    )
    mean_expr = f"if(count({EXACT_SCORE}) = count(*), double(avg({EXACT_SCORE})), avg(score)) AS mean"
    winner_expr = "min(struct(-mean, supplier_id)).supplier_id AS winner"
    return (
        scores.groupBy(*bid_keys)
        .agg(*exprs(mean_expr))
        .join(listed_suppliers, bid_keys, "left")
        .groupBy("project_id")
        .agg(*exprs(winner_expr, "bool_or(listed IS NULL) AS scores_unlisted"))
    )


def check_projects(
    projects: DataFrame, scores: DataFrame, bucket: str = EVIDENCE_BUCKET
) -> DataFrame:
    """Validate each project, adding a `violations` array of failed checks and a `valid` flag.

    Scores are unique per expert and supplier, so an expert scored exactly the listed suppliers when
    no unlisted supplier was scored and the counts match.
    """
    supplier_names = "concat(offers.supplier_name, flatten(transform(offers, offer -> coalesce(offer.aliases, array()))))"
    normalized_names = (
        r"transform(names, name -> lower(upper(regexp_replace(name, r'(?U)\s', ''))))"
    )
    supplier_count = "size(array_distinct(offers.supplier_id))"
    ids = "concat(array(project_id), offers.supplier_id, files.file_id)"
    thresholds_in_range = (
        "score_bias_threshold BETWEEN 0 AND 100 AND ai_min_confidence BETWEEN 0 AND 1"
    )
    is_trusted_file = f"""file.bucket = {quoted(bucket)} AND file.media_type = 'image/png'
        AND endswith(file.object_key, '.png')
        AND NOT arrays_overlap(split(file.object_key, '/'), array('', '.', '..'))"""
    violations_expr = all_matches(
        {
            "bad_id": f"bad_expert_id OR exists({ids}, id -> {_is_invalid_id('id')})",
            "bad_threshold": f"({thresholds_in_range}) IS NOT TRUE",
            "bad_suppliers": f"""size(offers) = 0 OR {_has_duplicates('offers.supplier_id')}
                OR exists(offers, offer -> coalesce(array_size(offer.aliases), 0) = 0)
                OR exists(names, name -> {blank('name')}) OR {_has_duplicates(normalized_names)}""",
            "bad_scores": f"""most_scored IS NULL OR out_of_range OR scores_unlisted
                OR fewest_scored != {supplier_count} OR most_scored != {supplier_count}""",
            "expert_names": "misnamed",
            "wrong_winner": "winner IS NOT NULL AND NOT winner <=> original_winner_supplier_id",
            "bad_evidence": f"""NOT sort_array(files.role) <=> array({', '.join(map(quoted, sorted(DOCUMENT_TYPES)))})
                OR {_has_duplicates('files.file_id')} OR exists(files, file -> ({is_trusted_file}) IS NOT TRUE)""",
        }
    )
    score_stats = _summarize_panels(scores).join(
        _compute_winners(scores, projects), "project_id"
    )
    enriched = projects.join(score_stats, "project_id", "left").selectExpr(
        "*",
        "coalesce(suppliers, array()) AS offers",
        "coalesce(evidence_files, array()) AS files",
        f"{supplier_names} AS names",
    )
    checked_projects = evaluate_once(enriched, violations=violations_expr)
    return checked_projects.selectExpr(
        *projects.columns, "size(violations) = 0 AS valid", "violations"
    )


def require_valid_projects(checked_projects: DataFrame) -> None:
    """Raise an error if any project failed validation."""
    require_empty(
        checked_projects.filter("NOT valid").select("project_id", "violations"),
        "some tenders cannot be audited",
    )
