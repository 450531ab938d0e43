"""Small files, rows and replies. Every name, address and model answer here is made up for the tests."""

import gzip
import hashlib
import json
import struct
import zlib
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
ARCHIVE_PATH = "crawl-data/CC-MAIN-TEST/one.warc.gz"


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def create_arrow_table(table, rows):
    """Create an Arrow table from row dictionaries, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
    )


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_parquet(data_dir, table, rows):
    pq.write_table(create_arrow_table(table, rows), table.path(data_dir))
    return table.path(data_dir)


def words(prefix, count):
    return [f"{prefix}w{i}" for i in range(count)]


def png(pixels, filters=(0, 1, 2)):
    """Encode an 8-bit greyscale PNG, cycling through the given filter types row by row."""
    padded = np.pad(np.asarray(pixels, int), ((1, 0), (1, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    paeth = np.choose(
        np.abs(left + up - upper_left - np.stack([left, up, upper_left])).argmin(
            axis=0
        ),
        [left, up, upper_left],
    )
    predictors = (0 * left, left, up, (left + up) // 2, paeth)
    scanlines = b"".join(
        bytes([filter_type := filters[row % len(filters)]])
        + (padded[row + 1, 1:] - predictors[filter_type][row])
        .astype(np.uint8)
        .tobytes()
        for row in range(len(left))
    )
    return make_png_file(*left.shape[::-1], zlib.compress(scanlines, 1))


def make_png_file(width, height, compressed_rows, colour_type=0):
    chunks = (
        b"IHDR" + struct.pack(">IIBB3x", width, height, 8, colour_type),
        b"IDAT" + compressed_rows,
        b"IEND",
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in chunks
    )


def make_texture(seed, width=640, height=480):
    """Generate pixels that pass both photo rule sets at the default size, with a distinct perceptual hash per seed."""
    cells = np.random.default_rng(seed).choice([80, 170], (8, 8))
    rows, columns = np.indices((height, width))
    return cells[rows * 8 // height, columns * 8 // width] + 10 * ((rows + columns) % 2)


def make_wav(num_frames, sample_rate=8000, channels=1, bit_depth=16, tag=1, before=b""):
    frame_bytes = channels * ((bit_depth + 7) // 8)
    fmt_chunk = struct.pack(
        "<4sIHHIIHH",
        b"fmt ",
        16,
        tag,
        channels,
        sample_rate,
        sample_rate * frame_bytes,
        frame_bytes,
        bit_depth,
    )
    body = (
        b"WAVE"
        + before
        + fmt_chunk
        + struct.pack("<4sI", b"data", num_frames * frame_bytes)
        + bytes(num_frames * frame_bytes)
    )
    return struct.pack("<4sI", b"RIFF", len(body)) + body


def make_warc_record(url, body, content_type="text/html", **overrides):
    """Build a WARC record as a single gzip member. An override such as `Record_ID=None` omits that header."""
    http_response = (
        f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n\r\n".encode() + body
    )
    header_fields = dict(
        Type="response",
        Date="2025-02-03T04:05:06Z",
        Record_ID=f"<urn:{sha256(url.encode())[:8]}>",
    )
    header_fields |= dict(Target_URI=url, Payload_Digest="sha1:ABC") | overrides
    headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n"
        for name, value in header_fields.items()
        if value is not None
    )
    return gzip.compress(
        f"WARC/1.0\r\n{headers}Content-Length: {len(http_response)}\r\n\r\n".encode()
        + http_response
        + b"\r\n\r\n",
        mtime=0,
    )


def crawl(records):
    """Build the crawl index rows and WARC archive from (url, record) pairs."""
    captures, archive = [], b""
    for url, record in records:
        captures.append(
            dict(
                target_url=url,
                url=url,
                crawl_id="CC-MAIN-TEST",
                capture_timestamp="20250102030405",
                status=200,
            )
            | dict(
                mime="text/html",
                digest="abc",
                warc_filename=ARCHIVE_PATH,
                warc_offset=len(archive),
                warc_length=len(record),
            )
        )
        archive += record
    return captures, archive


def stored(bucket, files):
    return [
        dict(bucket=bucket, object_key=key, content=content)
        for key, content in files.items()
    ]


def asset(record_id, modality="text", text="four plain words here", **overrides):
    row = dict(
        record_id=record_id,
        modality=modality,
        text=text,
        license_id="MIT",
        split="train",
        mime_type="text/plain",
    )
    return (
        row
        | dict(source_uri=f"https://assets.test/{record_id}", metadata_json="{}")
        | overrides
    )


def material(claim_id, file_id, file_order, material_type="photo"):
    role, mime_subtype, extension = (
        ("damage_photo", "jpeg", "jpg")
        if material_type == "photo"
        else ("supporting_document", "png", "png")
    )
    key = f"claims/{claim_id}/{material_type}s/{file_id}.{extension}"
    row = dict(
        file_id=file_id,
        file_order=file_order,
        role=role,
        media_type=f"image/{mime_subtype}",
        bucket="claim-files",
        object_key=key,
    )
    return row if material_type == "photo" else row | dict(annotation_key=f"{key}.json")


def claim(claim_id, materials, description="a dent"):
    row = dict(
        claim_id=claim_id,
        scenario="hail",
        description=description,
        submitted_at=NOON,
        is_test_claim=False,
    )
    return row | dict(materials_json=json.dumps(materials))


def box(left, top, width=100, height=20):
    return [
        float(value)
        for value in (
            left,
            top,
            left + width,
            top,
            left + width,
            top + height,
            left,
            top + height,
        )
    ]


def make_form_lines(claim_id):
    texts = (
        f"Claim No. {claim_id}",
        "Claimant name: Sam Example",
        "Loss date: 3/1/2025",
    )
    return [(text, 0.9, box(0, 30 * row)) for row, text in enumerate(texts)]


def make_ocr_rows(bucket, key, lines):
    return [
        dict(
            bucket=bucket,
            object_key=key,
            line_no=line_no,
            text=text,
            confidence=confidence,
            corners=corners,
        )
        for line_no, (text, confidence, corners) in enumerate(lines)
    ]


def damage(**overrides):
    """Build a model response for clear, minor damage that is valid as both an assessment and a report."""
    response = dict.fromkeys(
        (
            "vehicle_visible",
            "target_vehicle_clear",
            "damage_visible",
            "finding_determinate",
        ),
        True,
    )
    response |= dict(
        damaged_parts=["hood"],
        damage_types=["dent"],
        evidence_summary="a dent",
        evidence_limitations=[],
    )
    return response | dict(severity_hint="minor", confidence=0.9) | overrides


def audit_fact(role, **overrides):
    is_recommendation = role == "expert_recommendation"
    fact = dict(
        document_type="recommendation_record" if is_recommendation else role,
        expert_id="EXP-001",
    )
    fact |= dict(
        supplier_name="Alder" if is_recommendation else None,
        recommended=True if is_recommendation else None,
    )
    fact |= dict(
        participated=None if is_recommendation else True,
        recused=None if is_recommendation else False,
    )
    return fact | dict(evidence_quote="as written", confidence=0.96) | overrides


def make_model_response(
    response_id,
    task,
    subject_id,
    file_id,
    content,
    response,
    attempt=1,
    offset_seconds=0,
):
    requested_at = NOON + timedelta(seconds=offset_seconds)
    return (
        dict(
            response_id=response_id,
            task=task,
            subject_id=subject_id,
            file_id=file_id,
            input_sha256=sha256(content),
        )
        | dict(
            attempt=attempt,
            requested_at=requested_at,
            finished_at=requested_at + timedelta(microseconds=1500),
        )
        | dict(
            raw_response=(
                json.dumps(response) if isinstance(response, dict) else response
            )
        )
    )


def make_tender(
    project_id, score_matrix=((98, 50, 78), (80, 90, 75), (81, 89, 76), (79, 91, 74))
):
    """Build a valid project and its scores. By default, the first supplier wins only because of the first expert."""
    names = ("Alder", "Birch", "Cedar")
    suppliers = [
        dict(
            supplier_id=f"SUP-{name[0]}", supplier_name=f"{name} Works", aliases=[name]
        )
        for name in names
    ]
    files = [
        dict(
            file_id=f"FILE-{role[0].upper()}",
            role=role,
            bucket="audit-evidence",
            media_type="image/png",
        )
        | dict(object_key=f"{project_id}/{role}.png")
        for role in ("expert_recommendation", "committee_minutes")
    ]
    project = dict(
        project_id=project_id,
        title="Roofing",
        original_winner_supplier_id="SUP-A",
        score_bias_threshold=15.0,
    )
    scores = [
        dict(
            project_id=project_id,
            expert_id=f"EXP-{expert_no:03d}",
            expert_name=f"Expert {expert_no}",
        )
        | dict(supplier_id=supplier["supplier_id"], score=float(score))
        for expert_no, expert_scores in enumerate(score_matrix, 1)
        for supplier, score in zip(suppliers, expert_scores)
        if score is not None
    ]
    return (
        project
        | dict(ai_min_confidence=0.75, suppliers=suppliers, evidence_files=files),
        scores,
    )
