"""Row-by-row reference implementation of asset resolution and profiling."""

import base64
import io
import re
import wave
from collections import Counter
from fractions import Fraction
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.models.common import (
    blank,
    bucket,
    collapse_whitespace,
    distinct,
    to_fraction,
    group_rows_by,
    round_half_up,
    true_condition_names,
    parse_strict_json,
    sha256,
    size,
    table,
    trim,
)

MODALITIES = ("audio", "document", "image", "text")


def get_metadata_field(row, name, default):
    metadata = parse_strict_json(row["metadata_json"])
    return (
        metadata[name]
        if isinstance(metadata, dict) and isinstance(metadata.get(name), str)
        else default
    )


def _words(text):
    return len(re.findall("[A-Za-z0-9_]+", text))


def _load_payload(row, store):
    if not blank(row["content_path"]):
        return "path", store.get(trim(row["content_path"]))
    if blank(row["content_base64"]):
        return "text", (row["text"] or "").encode()
    encoded = trim(row["content_base64"])
    base64_match = re.fullmatch(
        "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{3}=|[A-Za-z0-9+/]{2}==)?", encoded
    )
    return "base64", base64.b64decode(encoded) if base64_match else None


@cache
def asset_payloads(folder):
    rows = distinct(table(folder, "media_assets"))
    id_counts = Counter(row["record_id"] for row in rows)
    resolved = []
    for row in rows:
        origin, payload = _load_payload(row, bucket(folder, "asset-store"))
        statuses = true_condition_names(
            bad_id=blank(row["record_id"]) or id_counts[row["record_id"]] > 1,
            unsupported_modality=row["modality"] not in MODALITIES,
            missing_object=origin == "path" and payload is None,
            bad_base64=payload is None,
            hash_mismatch=trim(row["expected_sha256"]).lower()
            not in ("", sha256(payload)),
            ok=True,
        )
        payload_fields = dict(
            payload=payload, content_sha256=sha256(payload), byte_size=size(payload)
        )
        resolved.append(row | payload_fields | dict(origin=origin, status=statuses[0]))
    return resolved


def _get_valid_assets(folder, modality):
    return [
        row
        for row in asset_payloads(folder)
        if row["status"] == "ok" and row["modality"] == modality
    ]


def _decode_payload(row):
    text = row["payload"].decode(errors="replace")
    return text, text.encode() != row["payload"]


def profile_documents(folder):
    rows = []
    for row in _get_valid_assets(folder, "document"):
        text, has_invalid_utf8 = _decode_payload(row)
        flags = true_condition_names(
            invalid_utf8=has_invalid_utf8, empty_document=blank(text)
        )
        line_count = 0 if blank(text) else len((trim(text) + ".").splitlines())
        rows.append(
            row
            | dict(
                content_text=trim(text),
                line_count=line_count,
                risk_flags=flags,
                quality_score=float(line_count > 0),
            )
        )
    return rows


def profile_texts(folder):
    rows = []
    for row in _get_valid_assets(folder, "text"):
        text, has_invalid_utf8 = _decode_payload(row)
        flags = true_condition_names(
            invalid_utf8=has_invalid_utf8, text_too_short=_words(text) < 4
        )
        profile = dict(
            content_text=collapse_whitespace(text),
            token_count=_words(text),
            language=get_metadata_field(row, "language", "unknown"),
        )
        rows.append(
            row
            | profile
            | dict(risk_flags=flags, quality_score=(1.0, 0.6, 0.2)[len(flags)])
        )
    return rows


def _parse_svg_dimensions(row):
    try:
        root = minidom.parseString(row["payload"]).documentElement
    except (ExpatError, LookupError):
        return None
    if row["mime_type"] != "image/svg+xml" or root.localName != "svg":
        return None
    matches = (
        re.fullmatch(r"([0-9]+)(\.[0-9]+)?(px)?", trim(root.getAttribute(name)))
        for name in ("width", "height")
    )
    dimensions = [int(match[1]) if match else None for match in matches]
    view_box = root.getAttribute("viewBox").replace(",", " ").split()
    if None in dimensions and len(view_box) == 4:
        try:
            return [
                dimension or fallback
                for dimension, fallback in zip(
                    dimensions, [int(float(part)) for part in view_box[2:]]
                )
            ]
        except (ValueError, OverflowError):
            pass
    return dimensions


def profile_images(folder):
    rows = []
    for row in _get_valid_assets(folder, "image"):
        dimensions = _parse_svg_dimensions(row)
        width, height = dimensions or (None, None)
        has_dimensions = width and height
        flags = true_condition_names(
            invalid_image=not dimensions,
            missing_dimensions=not has_dimensions,
            low_resolution=has_dimensions and min(dimensions) < 512,
        )[:1]
        rows.append(
            row
            | dict(
                width=width,
                height=height,
                risk_flags=flags,
                quality_score=0.5 if flags else 1.0,
            )
        )
    return rows


def profile_audio(folder):
    rows = []
    for row in _get_valid_assets(folder, "audio"):
        try:
            clip = wave.open(io.BytesIO(row["payload"]))
            sample_rate, seconds = clip.getframerate(), Fraction(
                clip.getnframes(), clip.getframerate()
            )
            flags, seconds = true_condition_names(
                audio_too_short=seconds < Fraction(5, 1000)
            ), round_half_up(seconds, 4)
        except (wave.Error, EOFError, ZeroDivisionError):
            sample_rate, seconds, flags = None, None, ["invalid_audio"]
        rows.append(
            row
            | dict(
                sample_rate=sample_rate,
                duration_seconds=seconds,
                risk_flags=flags,
                quality_score=0.5 if flags else 1.0,
            )
        )
    return rows


@cache
def asset_feature_records(folder):
    rows = []
    for row in (
        profile_documents(folder)
        + profile_texts(folder)
        + profile_images(folder)
        + profile_audio(folder)
    ):
        flags = row["risk_flags"] + true_condition_names(
            missing_license=blank(row["license_id"])
        )
        score = round_half_up(
            max(row["quality_score"] - 0.25 * blank(row["license_id"]), 0), 3
        )
        text = row.get("content_text", row["text"] or "")
        rows.append(
            row
            | dict(
                license_id=row["license_id"] or "",
                content_text=text,
                token_count=_words(text),
                risk_flags=flags,
            )
            | dict(
                quality_score=score,
                decision="accepted" if score >= 0.8 and not flags else "rejected",
            )
            | dict(
                media_metrics={
                    name: row.get(name)
                    for name in ("width", "height", "duration_seconds", "sample_rate")
                }
            )
        )
    return rows


def training_data_release(folder):
    return [
        row for row in asset_feature_records(folder) if row["decision"] == "accepted"
    ]


def modality_summary(folder):
    return [
        dict(
            modality=modality,
            records=len(rows),
            total_bytes=sum(row["byte_size"] for row in rows),
        )
        | dict(
            avg_quality_score=round_half_up(
                sum(to_fraction(row["quality_score"]) for row in rows) / len(rows), 3
            )
        )
        | {
            decision: sum(row["decision"] == decision for row in rows)
            for decision in ("accepted", "rejected")
        }
        for modality, rows in group_rows_by(
            asset_feature_records(folder), "modality"
        ).items()
    ]


def _iter_catalog_files(folder):
    for row in distinct(table(folder, "media_assets")):
        if path := trim(row["content_path"]):
            is_unsafe = path.startswith("/") or ".." in path.split("/")
            stored_bytes = (
                None if is_unsafe else bucket(folder, "asset-store").get(path)
            )
            yield row, path, is_unsafe, stored_bytes, trim(
                row["expected_sha256"]
            ).lower()


def verify_asset_snapshot(folder):
    results = []
    for row, path, is_unsafe, stored_bytes, expected_sha256 in _iter_catalog_files(
        folder
    ):
        statuses = true_condition_names(
            unsafe_path=is_unsafe,
            missing=stored_bytes is None,
            hash_mismatch=sha256(stored_bytes) != expected_sha256,
            size_mismatch=row["expected_bytes"] not in (None, size(stored_bytes)),
            verified=True,
        )
        results.append((row["record_id"], path, statuses[0], stored_bytes))
    catalog_paths = {path for _, path, _, _ in results}
    results += [
        (None, key, "unlisted", stored_bytes)
        for key, stored_bytes in bucket(folder, "asset-store").items()
        if key not in catalog_paths
    ]
    return [
        dict(
            record_id=record_id,
            object_key=key,
            status=status,
            actual_sha256=sha256(stored_bytes),
            actual_bytes=size(stored_bytes),
        )
        for record_id, key, status, stored_bytes in results
    ]


def asset_snapshot_refresh(folder):
    rows = []
    for row, path, is_unsafe, stored_bytes, expected_sha256 in _iter_catalog_files(
        folder
    ):
        source_bytes = bucket(folder, "asset-origin").get(row["source_uri"])
        action = true_condition_names(
            unsafe_path=is_unsafe,
            kept=sha256(stored_bytes) == expected_sha256,
            source_missing=source_bytes is None,
            too_large=len(source_bytes or b"") > 5_242_880,
            hash_mismatch=sha256(source_bytes) != expected_sha256,
            fetched=True,
        )[0]
        content = dict(kept=stored_bytes, fetched=source_bytes).get(action)
        rows.append(
            row
            | dict(
                content_path=path,
                action=action,
                sha256=sha256(content),
                byte_size=size(content),
            )
        )
    return rows
