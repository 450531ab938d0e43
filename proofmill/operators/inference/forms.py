"""Extract claim form fields from OCR lines using labels and layout."""

from pyspark.sql import DataFrame

from proofmill.functions.arrow import kernel_column
from proofmill.functions.sql import evaluate_once, first_match, quoted, struct_of
from proofmill.functions.text import matches, trim_whitespace
from proofmill.kernels.layout import MATCHED_FIELDS_TYPE, borrow_values

# Regex for each field's printed label on a claim form.
FORM_LABELS = {
    "claim_number": r"claim\s*(?:number|no\.?|#)",
    "claimant_name": r"claimant\s*name",
    "loss_date": r"loss\s*date",
}

# Maximum horizontal overlap (pixels) and vertical offset (fraction of line height) between a label and its value.
_OVERLAP_PIXELS = 20
_ROW_TOLERANCE = 0.65


def _lines_with_geometry() -> str:
    """Build a SQL expression adding geometry to each line. Label lines get a `field` and the text after the label as `value`."""
    patterns = {name: quoted(rf"(?iU)\A{label}") for name, label in FORM_LABELS.items()}
    any_label = quoted(rf"(?iU)\A(?:{'|'.join(FORM_LABELS.values())})\s*[:#-]?")
    inline_value = trim_whitespace(
        f"regexp_replace(line.text, {any_label}, '')", also=":-"
    )
    line_struct = struct_of(
        field=first_match(
            {name: f"line.text RLIKE {pattern}" for name, pattern in patterns.items()}
        ),
        value=f"if(line.text RLIKE {any_label}, {inline_value}, line.text)",
        left="line.left",
        right="line.right",
        middle="(line.top + line.bottom) / 2",
        height="greatest(line.bottom - line.top, 1)",
    )
    return f"transform(lines, line -> {line_struct})"


def _last_field_value(field: str) -> str:
    last_values = (
        f"try_element_at(filter({array_col}, line -> line.field = '{field}'), -1).value"
        for array_col in ("borrowed", "placed")
    )
    return f"coalesce({', '.join(last_values)}, '')"


def _iso_loss_date(text: str) -> str:
    is_year_first = matches(text, r"(?!0000)[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}")
    is_month_first = matches(text, "[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}")
    normalized_date = (
        f"CASE WHEN {is_year_first} THEN translate({text}, '/.', '--') "
        f"WHEN {is_month_first} THEN regexp_replace({text}, '(.+)/(.+)/(.+)', '$3-$1-$2') END"
    )
    return f"coalesce(string(try_cast({normalized_date} AS DATE)), '')"


def extract_form_fields(documents: DataFrame) -> DataFrame:
    """Add `claim_number`, `claimant_name` and `loss_date` to OCR documents, using '' for missing fields.

    Values are read from the text after the label on the same line. Labels without one are matched, in reading
    order, to the nearest unassigned line to their right. Matched values take precedence over inline values.
    """
    lines_to_match = "if(exists(placed, line -> line.value = ''), placed, NULL)"
    adjacent_values = kernel_column(
        borrow_values,
        MATCHED_FIELDS_TYPE,
        lines_to_match,
        overlap=_OVERLAP_PIXELS,
        tolerance=_ROW_TOLERANCE,
    )
    matched = evaluate_once(documents, placed=_lines_with_geometry()).withColumn(
        "borrowed", adjacent_values
    )
    extracted = evaluate_once(
        matched,
        written=struct_of(**{field: _last_field_value(field) for field in FORM_LABELS}),
    )
    loss_date = _iso_loss_date("written.loss_date")
    return extracted.selectExpr(
        *documents.columns,
        "written.claim_number",
        "written.claimant_name",
        f"{loss_date} AS loss_date",
    )
