"""Reference model of the claim evidence graph, computed per file."""

from collections import Counter
from functools import cache

from tests.models import inference
from tests.models.claims import as_text, claim_materials
from tests.models.common import (
    blank,
    bucket,
    checks,
    distinct,
    group_rows_by,
    true_condition_names,
    is_number,
    is_strings,
    parse_strict_json,
    pick,
    repeated,
    sha256,
    size,
    table,
    trim,
)
from tests.models.photos import quality

_KIND_BY_MEDIA_TYPE = {"image/jpeg": "photo", "image/png": "document"}


def _read_stored_object(folder, material, key_column="object_key"):
    return (
        bucket(folder, "claim-files").get(material[key_column])
        if material["bucket"] == "claim-files"
        else None
    )


def check_claim_manifests(folder):
    rows = claim_materials(folder)
    relative_path_rows = [
        row for row in rows if not (row["object_key"] or "").startswith("/")
    ]
    by_media_type = group_rows_by(rows, "media_type")
    errors = checks(
        missing_field=sum(
            blank(*pick(row, "file_id role media_type bucket object_key").values())
            for row in rows
        ),
        unsupported_media=sum(
            row["media_type"] not in _KIND_BY_MEDIA_TYPE for row in rows
        ),
        absolute_path=len(rows) - len(relative_path_rows),
        missing_file=sum(
            not blank(row["object_key"]) and _read_stored_object(folder, row) is None
            for row in relative_path_rows
        ),
        missing_annotation=sum(
            blank(r["annotation_key"])
            or _read_stored_object(folder, r, "annotation_key") is None
            for r in by_media_type["image/png"]
        ),
        duplicate_file_id=repeated(
            row["file_id"] for row in rows if not blank(row["file_id"])
        ),
    )
    warnings = checks(
        no_photos=int(not by_media_type["image/jpeg"]),
        no_documents=int(not by_media_type["image/png"]),
    )
    return [row | dict(severity="error") for row in errors] + [
        row | dict(severity="warning") for row in warnings
    ]


def check_photo_labels(folder):
    labels = table(folder, "photo_labels")
    photo_keys = {
        (row["claim_id"], row["file_id"])
        for row in claim_materials(folder)
        if row["media_type"] == "image/jpeg"
    }
    label_keys = [(label["claim_id"], label["file_id"]) for label in labels]
    boolean_columns = ("usable_for_review", "needs_reshoot", *inference.FLAGS)
    return checks(
        unknown_photo=sum(key not in photo_keys or None in key for key in label_keys),
        null_boolean=sum(
            any(label[name] is None for name in boolean_columns) for label in labels
        ),
        bad_list=sum(
            not (
                is_strings(parse_strict_json(r["damaged_parts_json"]))
                and is_strings(parse_strict_json(r["damage_types_json"]))
            )
            for r in labels
        ),
        blank_audit_field=sum(
            blank(
                *pick(
                    r, "severity_label labeler_id labeled_at adjudication_status"
                ).values()
            )
            for r in labels
        ),
        duplicate_key=repeated(label_keys),
    )


@cache
def claim_file_inventory(folder):
    return [
        row
        | dict(
            kind=_KIND_BY_MEDIA_TYPE[row["media_type"]],
            content=(content := _read_stored_object(folder, row)),
        )
        | dict(
            file_exists=content is not None,
            file_size_bytes=size(content),
            sha256=sha256(content),
        )
        for row, *duplicates in group_rows_by(
            claim_materials(folder), "file_id"
        ).values()
        if not duplicates
        and not blank(row["file_id"])
        and row["media_type"] in _KIND_BY_MEDIA_TYPE
    ]


def _get_existing_files(folder, kind):
    return [
        row
        for row in claim_file_inventory(folder)
        if row["kind"] == kind and row["file_exists"]
    ]


def _get_photos_with_quality(folder):
    return [
        row | quality(row["content"]) for row in _get_existing_files(folder, "photo")
    ]


def duplicate_photos(folder):
    hashed_photos = sorted(
        (row for row in _get_photos_with_quality(folder) if row["perceptual_hash"]),
        key=lambda row: row["material_index"],
    )
    groups = group_rows_by(hashed_photos, "claim_id", "perceptual_hash").values()
    return [
        row | dict(first_file_id=first["file_id"])
        for first, *duplicates in groups
        for row in duplicates
    ]


def _parse_field_span(block):
    words = (
        [word if isinstance(word, dict) else {} for word in block["words"]]
        if isinstance(block.get("words"), list)
        else []
    )
    value = trim(as_text(block.get("text"))) or trim(
        " ".join(trim(as_text(word.get("text"))) for word in words)
    )
    box = block.get("box")
    box_valid = (
        isinstance(box, list)
        and len(box) == 4
        and all(map(is_number, box))
        and box[2] > box[0]
        and box[3] > box[1]
    )
    return dict(
        field_type=as_text(block.get("label")) or "unknown",
        field_value=value,
        box_valid=box_valid,
        needs_review=not (value and box_valid),
    )


def _parse_forms(folder):
    for row in _get_existing_files(folder, "document"):
        content = _read_stored_object(folder, row, "annotation_key") or b""
        text = content.decode(errors="replace")
        annotation = parse_strict_json(text) if text.encode() == content else None
        form = annotation.get("form") if isinstance(annotation, dict) else None
        yield row, form if isinstance(form, list) else None


def unreadable_annotations(folder):
    return [row for row, form in _parse_forms(folder) if form is None]


def document_spans(folder):
    spans = {}
    for row, form in _parse_forms(folder):
        for position, block in enumerate(form or []):
            block = block if isinstance(block, dict) else {}
            form_id = block["id"] if type(block.get("id")) is int else position
            span = _parse_field_span(block)
            node_id = f"evidence:document_span:{row['file_id']}:{form_id}"
            spans.setdefault(
                node_id,
                row
                | span
                | dict(
                    form_id=form_id,
                    field_name=f"{span['field_type']}_{form_id}",
                    evidence_node_id=node_id,
                ),
            )
    return list(spans.values())


def photo_model_runs(folder):
    calls_by_photo = group_rows_by(
        inference.calls(folder, "damage_report"),
        "subject_id",
        "file_id",
        "input_sha256",
    )
    rows = []
    for photo in _get_photos_with_quality(folder):
        if photo["decode_ok"]:
            call = inference.latest(
                calls_by_photo[photo["claim_id"], photo["file_id"], photo["sha256"]]
            )
            rows.append(
                photo
                | inference.parse_report_response(call and call["raw_response"])
                | dict(
                    run_id=f"model_run:photo_damage:{photo['file_id']}:photo_damage_v1:photo_damage_v1"
                )
                | dict(
                    input_image_sha256=photo["sha256"],
                    response_id=call and call["response_id"],
                )
                | dict(latency_ms=call and inference.latency(call))
            )
    return rows


def _get_file_kinds_by_claim(folder):
    files_by_claim = group_rows_by(claim_file_inventory(folder), "claim_id")
    return [
        (claim, [row["kind"] for row in files_by_claim[claim["claim_id"]]])
        for claim in table(folder, "claims")
    ]


def review_tasks(folder, with_model=True):
    tasks = []

    def add_task(row, task_type, high_priority, id_column="file_id"):
        tasks.append(
            dict(
                task_id=f"task:{task_type}:{row[id_column]}",
                claim_id=row["claim_id"],
                task_type=task_type,
                status="open",
            )
            | dict(
                priority="high" if high_priority else "medium",
                source_file_id=row.get("file_id"),
                reason=...,
                suggested_action=...,
            )
        )

    for photo in _get_photos_with_quality(folder):
        if not photo["decode_ok"]:
            add_task(photo, "photo_decode_review", True)
        elif photo["needs_review"]:
            add_task(photo, "photo_quality_review", photo["quality_score"] < 0.4)
    for photo in duplicate_photos(folder):
        add_task(photo, "duplicate_photo_review", False)
    for run in photo_model_runs(folder) if with_model else []:
        if run["status"] != "success":
            add_task(run, "model_output_review", True, "run_id")
        elif run["needs_review"]:
            add_task(
                run,
                "photo_damage_review",
                not run["vehicle_visible"] or run["confidence"] < 0.4,
            )
    for span in document_spans(folder):
        if span["needs_review"]:
            add_task(span, "document_field_review", False, "evidence_node_id")
    for claim, kinds in _get_file_kinds_by_claim(folder):
        if len(set(kinds)) < 2:
            add_task(claim, "missing_material_review", True, "claim_id")
    return tasks


def evidence_graph_baseline(folder):
    tasks_by_claim = group_rows_by(review_tasks(folder, with_model=False), "claim_id")
    rows = []
    for claim, kinds in _get_file_kinds_by_claim(folder):
        task_types = [task["task_type"] for task in tasks_by_claim[claim["claim_id"]]]
        status = true_condition_names(
            missing_required_materials=len(set(kinds)) < 2,
            needs_review=task_types,
            complete=True,
        )[0]
        rows.append(
            claim
            | dict(
                file_count=len(kinds),
                photo_count=kinds.count("photo"),
                document_count=kinds.count("document"),
            )
            | dict(
                review_task_count=len(task_types),
                photo_review_count=sum(
                    "photo" in task_type for task_type in task_types
                ),
            )
            | dict(
                document_review_count=task_types.count("document_field_review"),
                claim_packet_status=status,
            )
        )
    return rows


def evidence_sql_worklist(folder):
    claims_by_id = group_rows_by(evidence_graph_baseline(folder), "claim_id")
    photos_by_id = group_rows_by(_get_photos_with_quality(folder), "file_id")

    def sort_key(task):
        file_id = task["source_file_id"]
        return (
            task["priority"] != "high",
            task["task_type"],
            file_id is None,
            file_id or "",
            task["task_id"],
        )

    return [
        task
        | pick(
            claims_by_id[task["claim_id"]][0], "claim_packet_status review_task_count"
        )
        | {
            name: photo.get(name)
            for name in ("decode_ok", "quality_score", "issue_flags")
        }
        | dict(queue_position=position)
        for position, task in enumerate(
            sorted(review_tasks(folder, with_model=False), key=sort_key), 1
        )
        for photo in photos_by_id[task["source_file_id"]] or [{}]
    ]


def evidence_graph_semantic(folder):
    nodes = [
        *(("claim", row, row["claim_id"], False) for row in table(folder, "claims")),
        *(
            ("file", row, row["file_id"], not row["file_exists"])
            for row in claim_file_inventory(folder)
        ),
        *(
            ("photo_quality", row, row["file_id"], row["needs_review"])
            for row in _get_photos_with_quality(folder)
        ),
        *(
            (
                "document_span",
                row,
                f"{row['file_id']}:{row['form_id']}",
                row["needs_review"],
            )
            for row in document_spans(folder)
        ),
        *(
            ("photo_damage", row, row["file_id"], True)
            for row in photo_model_runs(folder)
        ),
        *(("review_task", row, row["task_id"], True) for row in review_tasks(folder)),
    ]
    return [
        dict(
            node_id=f"evidence:{node_type}:{subject_id}",
            claim_id=row["claim_id"],
            node_type=node_type,
            created_by=...,
            payload_json=...,
        )
        | dict(
            source_file_id=row.get("file_id", row.get("source_file_id")),
            requires_human_confirmation=needs_confirmation,
        )
        for node_type, row, subject_id, needs_confirmation in nodes
    ]


def _label_needs_review(label):
    return not label["usable_for_review"] or bool(label["needs_reshoot"])


def _compute_metric(folder, name, predictions, get_label_sets):
    """Compute confusion matrix counts, precision, recall and F1 against the photo labels.

    `get_label_sets` returns the predicted and ground-truth sets for a prediction and its matching label.
    """
    predictions_by_key = group_rows_by(predictions, "claim_id", "file_id")
    labels = table(folder, "photo_labels")
    pairs = [
        get_label_sets(row, label)
        for label in labels
        for row in predictions_by_key[label["claim_id"], label["file_id"]]
    ]
    confusion = Counter(
        true_condition_names(tp=predicted & actual, fp=predicted, fn=actual, tn=True)[0]
        for predicted, actual in pairs
    )
    precision, recall = (
        (
            confusion["tp"] / total
            if (total := confusion["tp"] + confusion[error_type])
            else None
        )
        for error_type in ("fp", "fn")
    )
    return (
        dict(
            metric_name=name,
            support=len(pairs),
            unmatched_label_count=len(labels) - len(pairs),
        )
        | dict(
            true_positive=confusion["tp"],
            false_positive=confusion["fp"],
            true_negative=confusion["tn"],
            false_negative=confusion["fn"],
        )
        | dict(
            precision=precision,
            recall=recall,
            f1=2 / (1 / precision + 1 / recall) if confusion["tp"] else None,
        )
    )


def _to_label_sets(*values):
    return [{"yes"} if value else set() for value in values]


def _get_review_label_sets(row, label):
    return _to_label_sets(row["needs_review"], _label_needs_review(label))


def photo_quality_eval(folder):
    return [
        _compute_metric(
            folder,
            "photo_quality_needs_review",
            _get_photos_with_quality(folder),
            _get_review_label_sets,
        )
    ]


def damage_model_eval(folder):
    def normalize_labels(values):
        return (
            {trim(as_text(value)).lower() for value in values} - {""}
            if isinstance(values, list)
            else set()
        )

    def make_list_extractor(name):
        return lambda row, label: (
            normalize_labels(row[name]) - {"unknown", "none_visible"},
            normalize_labels(parse_strict_json(label[f"{name}_json"])),
        )

    def make_flag_extractor(name):
        return lambda row, label: _to_label_sets(row[name], label[name])

    extractors = {name: make_flag_extractor(name) for name in inference.FLAGS} | dict(
        needs_review=_get_review_label_sets
    )
    extractors |= {
        f"{name}_overlap": make_list_extractor(name)
        for name in ("damaged_parts", "damage_types")
    }
    return [
        _compute_metric(
            folder, f"photo_damage_{name}", photo_model_runs(folder), extractor
        )
        for name, extractor in extractors.items()
    ]


def photo_review_classifier(folder):
    labels_by_photo = group_rows_by(
        distinct(table(folder, "photo_labels")), "claim_id", "file_id"
    )
    return [
        photo
        | dict(
            label=_label_needs_review(photo_labels[0]),
            rule_score=1 - photo["quality_score"],
            review_probability=...,
        )
        for photo in _get_photos_with_quality(folder)
        if len(photo_labels := labels_by_photo[photo["claim_id"], photo["file_id"]])
        == 1
        and sha256(photo["claim_id"].encode())[0] in "0123"
    ]
