"""Reference models for crawl indexes, WARC archives and HTML pages, using standard library parsers."""

import base64
import re
import zlib
from datetime import date
from email.parser import BytesHeaderParser
from functools import cache
from hashlib import blake2b, sha1
from html.parser import HTMLParser
from urllib.parse import urlsplit

from tests.models.common import (
    bucket,
    checks,
    collapse_whitespace,
    day,
    distinct,
    group_rows_by,
    true_condition_names,
    pick,
    repeated,
    sha256,
    size,
    table,
    trim,
)
from tests.models.dedup import Deduplication

RANGE_COLUMNS = ("warc_filename", "warc_offset", "warc_length")
_BLOCK_TAGS = "title article main p h1 h2 h3 h4 h5 h6 li div section figcaption caption blockquote th td pre code summary"
_INLINE_TAGS = ("a", "b", "br", "code", "em", "img", "noscript", "script")


def _find_capture_errors(row):
    def is_url(text):
        return re.match("(?i)https?://", text or "") and urlsplit(text).hostname

    return true_condition_names(
        bad_crawl_id=not (row["crawl_id"] or "").startswith("CC-MAIN-"),
        bad_timestamp=not re.fullmatch("[0-9]{14}", row["capture_timestamp"] or ""),
        bad_url=not (is_url(row["target_url"]) and is_url(row["url"])),
        foreign_file=row["crawl_id"] is None
        or not (row["warc_filename"] or "").startswith(
            f"crawl-data/{row['crawl_id']}/"
        ),
        bad_range=row["warc_offset"] is None
        or row["warc_offset"] < 0
        or (row["warc_length"] or 0) <= 0,
        no_digest=not row["digest"],
        not_html_200=(row["status"], row["mime"]) != (200, "text/html"),
    )


def _get_valid_captures(folder):
    return [
        row for row in table(folder, "crawl_captures") if not _find_capture_errors(row)
    ]


def check_captures(folder):
    rows = table(folder, "crawl_captures")
    check_names = "bad_crawl_id bad_timestamp bad_url foreign_file bad_range no_digest not_html_200".split()
    counts = {
        name: sum(name in _find_capture_errors(row) for row in rows)
        for name in check_names
    }
    return checks(
        **counts,
        repeated_range=repeated(
            tuple(row[column] for column in RANGE_COLUMNS) for row in rows
        ),
    )


def select_captures(folder):
    selected = []
    for (crawl_id, target_url), rows in group_rows_by(
        _get_valid_captures(folder), "crawl_id", "target_url"
    ).items():
        requested_count = max(
            1 if row["wanted_captures"] is None else row["wanted_captures"]
            for row in rows
        )
        ranges = sorted(
            (min(row["capture_timestamp"] for row in captures), *key)
            for key, captures in group_rows_by(rows, *RANGE_COLUMNS).items()
        )
        for rank, values in enumerate(ranges[: max(requested_count, 0)], 1):
            selected.append(
                dict(
                    zip(("capture_timestamp", *RANGE_COLUMNS), values),
                    crawl_id=crawl_id,
                    target_url=target_url,
                )
                | dict(
                    capture_rank=rank, shortfall=max(requested_count - len(ranges), 0)
                )
            )
    return selected


def _parse_response(data):
    while data:
        decompressor = zlib.decompressobj(31)
        try:
            record = decompressor.decompress(data)
        except zlib.error:
            return None
        if not decompressor.eof:
            return None
        warc_header, _, content = record.partition(b"\r\n\r\n")
        headers = BytesHeaderParser().parsebytes(warc_header.partition(b"\r\n")[2])
        if headers["WARC-Type"] == "response":
            http_header, _, body = content[: int(headers["Content-Length"])].partition(
                b"\r\n\r\n"
            )
            return (
                headers,
                BytesHeaderParser()
                .parsebytes(http_header.partition(b"\r\n")[2])
                .get("Content-Type", ""),
                body,
            )
        data = decompressor.unused_data
    return None


def _verify_capture(row, archive):
    if archive is None:
        return dict(outcome="missing_file")
    data = archive[row["warc_offset"] : row["warc_offset"] + row["warc_length"]]
    if len(data) < row["warc_length"]:
        return dict(outcome="short_range")
    if not (response := _parse_response(data)):
        return dict(outcome="no_response")
    headers, content_type, body = response
    payload_type = headers.get("WARC-Identified-Payload-Type", "").split(";")[0].lower()
    errors = true_condition_names(
        too_large=len(body) > 5_242_880,
        uri_mismatch=headers["WARC-Target-URI"] != row["url"],
        digest_mismatch=headers.get("WARC-Payload-Digest", "").split(":", 1)[-1].lower()
        != row["digest"].lower(),
        no_record_id=not headers["WARC-Record-ID"],
        not_html=payload_type != "text/html"
        and "text/html" not in content_type.lower(),
    )
    if errors:
        return dict(outcome=errors[0])
    record_fields = dict(
        warc_record_id=headers["WARC-Record-ID"],
        warc_date=headers.get("WARC-Date", ""),
        html=body,
    )
    return dict(
        record_fields,
        outcome="ok",
        http_content_type=content_type,
        html_size=len(body),
        html_sha256=sha256(body),
    )


@cache
def read_warc_ranges(folder):
    archives = {
        obj["object_key"]: obj["content"]
        for obj in table(folder, "stored_objects")
        if obj["bucket"] == "crawl-archive"
    }
    null_fields = dict.fromkeys(
        ("warc_record_id", "warc_date", "http_content_type", "html_size", "html_sha256")
    )
    unique_captures = [
        min(rows, key=lambda row: (row["url"], row["capture_timestamp"], row["digest"]))
        for rows in group_rows_by(_get_valid_captures(folder), *RANGE_COLUMNS).values()
    ]
    return [
        row | null_fields | _verify_capture(row, archives.get(row["warc_filename"]))
        for row in unique_captures
    ]


def _parse_first_member(data):
    """Return the compressed length and WARC fields of the first gzip member, or None if it is invalid."""
    decompressor = zlib.decompressobj(31)
    try:
        warc_header, separator, content = decompressor.decompress(data).partition(
            b"\r\n\r\n"
        )
    except zlib.error:
        return None
    headers = BytesHeaderParser().parsebytes(warc_header.partition(b"\r\n")[2])
    length = headers.get("Content-Length", "")
    if not (
        decompressor.eof
        and warc_header.startswith(b"WARC/")
        and separator
        and length.isdigit()
        and int(length) <= len(content)
    ):
        return None
    header_names = dict(
        warc_type="Type", warc_record_id="Record-ID", warc_date="Date", url="Target-URI"
    )
    row = {
        column: trim(headers[f"WARC-{name}"])
        for column, name in header_names.items()
        if f"WARC-{name}" in headers
    }
    http_header, _, body = content[: int(length)].partition(b"\r\n\r\n")
    if row.get("warc_type") == "response" and http_header.startswith(b"HTTP/"):
        digest = base64.b32encode(sha1(body).digest()).decode()
        row |= dict(
            http_status=int(http_header.split()[1]),
            payload_bytes=len(body),
            payload_digest=digest,
        )
    return row | dict(
        readable=True, warc_length=len(data) - len(decompressor.unused_data)
    )


def parse_archive_records(filename, archive):
    null_fields = dict.fromkeys(
        "warc_type warc_record_id warc_date url http_status payload_bytes payload_digest".split()
    )
    rows, offset = [], 0
    while offset < len(archive):
        row = _parse_first_member(archive[offset:]) or dict(
            readable=False, warc_length=len(archive) - offset
        )
        rows.append(
            null_fields | row | dict(warc_filename=filename, warc_offset=offset)
        )
        offset += row["warc_length"]
    return rows


def archive_index_rebuild(folder):
    captures_by_file = group_rows_by(
        (
            row
            for row in table(folder, "crawl_captures")
            if None not in map(row.get, RANGE_COLUMNS)
        ),
        RANGE_COLUMNS[0],
    )

    def contains_range(outer, inner):
        relative_offset = inner["warc_offset"] - outer["warc_offset"]
        return 0 <= relative_offset <= outer["warc_length"] - inner["warc_length"]

    return [
        record
        | dict(
            indexed=any(
                contains_range(capture, record)
                for capture in captures_by_file[filename]
            )
        )
        for filename, archive in bucket(folder, "crawl-archive").items()
        for record in parse_archive_records(filename, archive)
    ]


def merge_range_requests(ranges, archives, max_gap=1024, region_bytes=8_388_608):
    requests, rows = [], []
    for filename, offset, length in sorted(ranges):
        region_key = filename, offset // region_bytes
        if (
            not requests
            or requests[-1][0] != region_key
            or offset > max(end for _, end in requests[-1][1]) + max_gap
        ):
            requests.append((region_key, []))
        requests[-1][1].append((offset, offset + length))
    for (filename, _), spans in requests:
        boundaries, archive = sorted(
            {boundary for span in spans for boundary in span}
        ), archives.get(filename)
        covered_lengths = (
            high - low
            for low, high in zip(boundaries, boundaries[1:])
            if any(start <= low < end for start, end in spans)
        )
        received = None if archive is None else archive[boundaries[0] : boundaries[-1]]
        rows.append(
            dict(
                warc_filename=filename,
                request_offset=boundaries[0],
                request_length=boundaries[-1] - boundaries[0],
            )
            | dict(range_count=len(spans), wanted_bytes=sum(covered_lengths))
            | dict(received_bytes=size(received), received_sha256=sha256(received))
            | dict(
                complete_range_count=sum(end <= len(archive or b"") for _, end in spans)
            )
        )
    return rows


def merged_range_fetch(folder):
    return merge_range_requests(
        group_rows_by(_get_valid_captures(folder), *RANGE_COLUMNS),
        bucket(folder, "crawl-archive"),
    )


class _PageParser(HTMLParser):
    """Minimal DOM builder for HTML that is well formed except for unclosed `p`, `li` and `b` tags."""

    def __init__(self, html):
        super().__init__()
        self.path = [dict(tag="", children=[])]
        self.elements = []
        self.feed(re.sub(r"</?[a-zA-Z!][^>]*\Z", "", html) + "<br>")

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE_TAGS:
            self.handle_endtag("p")
        if tag == "li" and self.path[-1]["tag"] == "li":
            self.path.pop()
        element = dict(tag=tag, attributes=dict(attrs), children=[])
        if all(
            node["tag"] not in ("script", "style", "noscript")
            for node in [*self.path, element]
        ):
            self.path[-1]["children"].append(element)
            self.elements.append(element)
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element["tag"] == tag for element in self.path):
            while self.path.pop()["tag"] != tag:
                pass

    def handle_data(self, data):
        children = self.path[-1]["children"]
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )

    def handle_comment(self, data):
        self.handle_starttag("br", [])


def _inside(element):
    for child in element["children"]:
        yield child
        if isinstance(child, dict):
            yield from _inside(child)


def _extract_text(element):
    attributes = element["attributes"]
    if element["tag"] == "meta":
        is_text_meta = attributes.get("name") == "description" or attributes.get(
            "property"
        ) in ("og:title", "og:description")
        return (
            collapse_whitespace(attributes.get("content", "")) if is_text_meta else ""
        )
    if element["tag"] in _BLOCK_TAGS.split():
        return collapse_whitespace(
            " ".join(node for node in _inside(element) if isinstance(node, str))
        )
    return (
        collapse_whitespace(attributes.get("alt") or "")
        if element["tag"] == "img"
        else ""
    )


def _blocks(html):
    elements = _PageParser(html or "").elements
    texts = []
    for element in filter(_extract_text, elements):
        has_nested_block = any(
            isinstance(node, dict) and len(_extract_text(node)) >= 80
            for node in _inside(element)
        )
        direct_text = collapse_whitespace(
            " ".join(node for node in element["children"] if isinstance(node, str))
        )
        texts.append(direct_text if has_nested_block else _extract_text(element))
    title = next(
        (
            trim("".join(element["children"]))
            for element in elements
            if element["tag"] == "title"
        ),
        "",
    )
    block_texts = [text for text in dict.fromkeys(texts) if len(text) >= 80][:200]
    return [
        dict(block_index=index, title=title, body=text, block_chars=len(text))
        for index, text in enumerate(block_texts)
    ]


def html_text_blocks(folder):
    return [
        dict(page_id=page["page_id"]) | block
        for page in table(folder, "pages")
        for block in _blocks(page["html"])
    ]


def _records_to_documents(records):
    for record in records:
        timestamp = record["capture_timestamp"]
        crawled_at = (
            day(record["warc_date"][:10])
            or day(f"{timestamp[:4]}-{timestamp[4:6]}-{timestamp[6:8]}")
            or date(1970, 1, 1)
        )
        domain = urlsplit(record["url"]).hostname.rstrip(".").removeprefix("www.")
        for block in _blocks(record["html"].decode(errors="replace")):
            digest = blake2b(
                f"{record['warc_record_id']}:{block['block_index']}".encode(),
                digest_size=12,
            ).hexdigest()
            yield (
                record
                | block
                | dict(
                    doc_id=f"cc-{digest}",
                    domain=domain,
                    crawled_at=crawled_at,
                    capture_url=record["url"],
                )
            )


def crawl_block_snapshot(folder):
    selected_ranges = group_rows_by(select_captures(folder), *RANGE_COLUMNS)
    records = [row for row in read_warc_ranges(folder) if row["outcome"] == "ok"]
    return list(
        _records_to_documents(
            row
            for row in records
            if tuple(row[column] for column in RANGE_COLUMNS) in selected_ranges
        )
    )


def crawl_dedup_release(folder):
    records_by_id = group_rows_by(
        (row for row in read_warc_ranges(folder) if row["outcome"] == "ok"),
        "warc_record_id",
    )
    return Deduplication(
        _records_to_documents(
            rows[0] for rows in records_by_id.values() if len(rows) == 1
        )
    ).kept()


def source_records(folder):
    columns = """crawl_id target_url capture_url capture_timestamp domain warc_record_id warc_date warc_filename
        warc_offset warc_length warc_digest http_content_type"""
    crawled_documents = (
        row for row in distinct(table(folder, "web_documents")) if row["warc_record_id"]
    )
    return [
        pick(rows[0], columns) | dict(text_block_rows=len(rows))
        for rows in group_rows_by(crawled_documents, *columns.split()).values()
    ]


def source_summary(folder):
    def get_distinct_values(column):
        return {row[column] for row in table(folder, "web_documents")} - {None}

    return [
        dict(
            text_block_rows=len(get_distinct_values("doc_id")),
            warc_record_rows=len(get_distinct_values("warc_record_id") - {""}),
        )
        | dict(
            capture_url_rows=len(get_distinct_values("capture_url") - {""}),
            target_url_rows=len(get_distinct_values("target_url") - {""}),
        )
        | dict(
            domain_rows=len(get_distinct_values("domain")),
            earliest_capture_date=min(get_distinct_values("crawled_at"), default=None),
        )
        | dict(latest_capture_date=max(get_distinct_values("crawled_at"), default=None))
    ]


def capture_shortfalls(folder):
    selected_by_target = group_rows_by(
        select_captures(folder), "crawl_id", "target_url"
    )
    rows = []
    for target, captures in group_rows_by(
        table(folder, "crawl_captures"), "crawl_id", "target_url"
    ).items():
        requested_count = max(
            1 if row["wanted_captures"] is None else row["wanted_captures"]
            for row in captures
        )
        shortfall = (
            selected_by_target[target][0]["shortfall"]
            if selected_by_target[target]
            else requested_count
        )
        if shortfall > 0:
            rows.append(
                captures[0]
                | dict(
                    selected_captures=len(selected_by_target[target]),
                    shortfall=shortfall,
                )
            )
    return rows
