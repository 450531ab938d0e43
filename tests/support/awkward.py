"""A small dataset covering all input tables, with mostly valid rows and a range of extreme edge cases.

All data is synthetic, including the corrupted text and adversarial model responses.
"""

import base64
import json
import random
from collections import defaultdict
from datetime import date
from itertools import product

import numpy as np

from proofmill.sources import tables
from tests.support import builders as build
from tests.support.builders import sha256

ALL_TABLES = [
    table for table in vars(tables).values() if isinstance(table, tables.Table)
]

_SIZE_LIMIT = 5 * 1024 * 1024
_BLANK_VALUES = (None, "", " ", "\xa0\t")
_MALFORMED_DATES = (
    None,
    "2025-02-30",
    "2025-3-01",
    " 2025-03-01",
    "2025-03-01\n",
    "0000-01-01",
    "2025-03-01T00:00",
)
_JSON_VALUES = (
    *(
        None,
        True,
        False,
        0,
        1,
        2,
        -0.5,
        0.39995,
        0.4,
        0.65,
        0.79995,
        0.8,
        1.0,
        "",
        " ",
        "Yes",
        " no",
        "0.7",
        "1e-1",
    ),
    *(
        "HIGH",
        "not visible",
        "a; b/c,",
        " Severe ",
        "total_loss",
        "None",
        "n/a",
        "exp-002",
        "  Alder\xa0Works",
        "NaN",
    ),
    *(
        [],
        [""],
        [" None "],
        ["blur"],
        ["blur", " blur"],
        ["occlusion", "blur"],
        ["a", None],
        ["a", 1],
        [["a"]],
        {"a": 1},
    ),
)
_JSON_WRAPPERS = (
    *(
        "```json\n%s\n```\n",
        "```JSON \r\n%s\r\n```",
        "```\n%s\n```",
        "```json%s```",
        "```json\n%s",
        "\xa0%s\N{IDEOGRAPHIC SPACE}",
    ),
    *(
        "Sure: %s",
        "%s thanks",
        "[%s]",
        "%s,1",
        "%s]",
        "%s}",
        "%s {}",
        "%.30s",
        "%.0snull",
        "%.0s",
        "%.0s{'confidence': 1}",
    ),
)
_DUPLICATE_KEY_JSON = (
    '{"a":1,"a":2}',
    '[{"why":"blur","why":"dark"},5]',
    '{"x":{"a":1,"a":2},"confidence":1}',
)
_NO_DAMAGE = dict(
    damage_visible=False, damaged_parts=[], damage_types=["None"], severity_hint="none"
)
_UNCERTAINTY_OVERRIDES = (
    dict(finding_determinate=False, evidence_limitations=["blur"]),
    *(dict(confidence=value) for value in (0.3999, 0.4, 0.7999, 0.8)),
    dict(vehicle_visible=False),
    dict(target_vehicle_clear=False),
    dict(severity_hint="severe"),
)


def _get_fault_for_row(faults, row_index):
    """Return the fault overrides at `row_index`, or no overrides if it is negative or out of range."""
    return faults[row_index] if 0 <= row_index < len(faults) else {}


class _EdgeCaseDataBuilder:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.rows = defaultdict(list)

    def any(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *alternatives, rate=0.06):
        return self.any(*alternatives) if self.random.random() < rate else default

    def add(self, table, *rows, repeats=True):
        self.rows[table.name] += [
            row for row in rows for _ in range(self.mostly(1, 2) if repeats else 1)
        ]

    def store(self, bucket, key, content):
        self.add(
            tables.STORED_OBJECTS, *build.stored(bucket, {key: content}), repeats=False
        )

    def reply(self, fields, extra_keys=()):
        pairs = [
            (name, self.mostly(value, *_JSON_VALUES, rate=0.03))
            for name, value in fields.items()
            if self.mostly(1, 0, rate=0.01)
        ]
        if self.mostly(False, True, rate=0.15):
            pairs.insert(
                self.any(0, 99),
                (self.any(*fields, *extra_keys, "extra"), self.any(*_JSON_VALUES)),
            )
        text = (
            "{"
            + ", ".join(f'"{name}": {json.dumps(value)}' for name, value in pairs)
            + "}"
        )
        return self.mostly(
            self.mostly("%s", *_JSON_WRAPPERS, rate=0.15) % text,
            None,
            text.replace("0.9", "NaN"),
            rate=0.03,
        )

    def calls(self, task, subject_id, file_id, content, fields, extra_keys=()):
        for _ in range(self.mostly(1, 0, 2, 3, rate=0.3)):
            response_args = (
                f"R{len(self.rows['model_responses'])}",
                task,
                subject_id,
                file_id,
                self.mostly(content, b"older"),
            )
            attempt_and_offset = self.mostly(1, 0, 2, 3, rate=0.2), self.any(
                0, 0, 1, 43_199, 43_200
            )
            self.add(
                tables.MODEL_RESPONSES,
                build.make_model_response(
                    *response_args, self.reply(fields, extra_keys), *attempt_and_offset
                ),
            )

    def documents(self):
        bodies = [
            *_BLANK_VALUES,
            "*** ___",
            "one",
            "ONE!",
            "a b c d",
            "d c b a",
            "a b c d e",
            "a a a a a",
            "a a a a a a",
        ]
        bodies += [
            "Café_au—lait 数据",
            "cafe\N{COMBINING ACUTE ACCENT} AU lait\xa0数据",
            "ΟΔΟΣ.Α ΟΔΟΣ İß x² ½ Ⅷ 한글 हिन्दी 😀 𝒳 ｚ",
            'a\\"b",\r\nc\rd',
        ]
        bodies += [
            " ".join(build.words("chain", 200)[start : start + 60])
            for start in range(0, 120, 2)
        ]
        bodies += [
            " ".join(build.words("edge", count)) for count in (11, 14, 15, 18, 24)
        ]
        bodies += [
            " ".join(
                build.words("template", 30) + build.words(f"t{i}", self.any(1, 2, 6, 9))
            )
            for i in range(40)
        ]
        for i, body in enumerate(
            bodies + self.random.choices(bodies, k=40) + [bodies[-1]] * 12
        ):
            metadata = {
                name: self.any(None, "", "a", "A", "b")
                for name in ("source", "domain", "capture_url", "warc_record_id")
            }
            crawled_at = self.any(
                None, date(1969, 1, 1), date(2025, 1, 1), date(2025, 1, 2)
            )
            doc_id = self.any("d", "D", "é", "😀", "ｚ") + str(i) if i else ""
            self.add(
                tables.WEB_DOCUMENTS,
                metadata
                | dict(
                    doc_id=doc_id,
                    body=body,
                    crawled_at=crawled_at,
                    title=self.any(None, "t"),
                ),
            )
            self.add(
                tables.LONG_DOCUMENTS,
                dict(doc_id=(i * 37) % 1009 - 20, text=body),
                repeats=False,
            )

    def page(self):
        def make_text():
            return " ".join(
                build.words(self.any(*"abcdefgh"), self.any(3, 17, 18, 19, 30))
            ) + self.any("", " &amp;\xa0é")

        templates = (
            "<p>%s<p>%s</p>",
            "<div>%s<div>%s</div></div>",
            "<ul><li>%s<li>%s</ul>",
            "<div>%s<!-- x -->%s</div>",
        )
        templates += (
            '<img alt="%s"><script>"<p>%s"</script>',
            '<meta name="description" content="%s"><h1>%s</h1>',
        )
        return self.any("", "<title> T  1 </title>") + "".join(
            self.any(*templates) % (make_text(), make_text())
            for _ in range(self.any(0, 2, 4))
        )

    def crawl(self):
        records = []
        for i in range(80):
            self.add(
                tables.PAGES,
                dict(page_id=i, html=self.mostly(self.page(), *_BLANK_VALUES)),
                repeats=False,
            )
            # The credentials in one of these URLs are dummy values.
            url = f"{self.any('http://a.test', 'HTTPS://u:p@WWW.www.B.test.:8443', 'http://[::1]')}/{i}"
            faults = (
                dict(Type="request"),
                dict(Record_ID=None),
                dict(Record_ID="<same>"),
                dict(Target_URI="x"),
                dict(Date=None),
            )
            faults += (
                dict(Payload_Digest=None),
                dict(Payload_Digest="aBc"),
                dict(Date="2025-13-01"),
                dict(content_type="x"),
            )
            body = self.page().encode() + self.any(b"", b"<p>" + b"\xff\xe2\x82" * 50)
            request_record = self.mostly(
                b"", build.make_warc_record(url, b"", Type="request")
            )
            records.append(
                (
                    url,
                    request_record
                    + build.make_warc_record(
                        url, body, **_get_fault_for_row(faults * 2, i)
                    ),
                )
            )
        for size in (_SIZE_LIMIT, _SIZE_LIMIT + 1) * 2:
            records.append(
                (
                    url := f"http://big.test/{len(records)}",
                    build.make_warc_record(url, b"<!--".ljust(size - 3) + b"-->"),
                )
            )
        captures, archive = build.crawl(records)
        self.store("crawl-archive", build.ARCHIVE_PATH, archive)
        for i, row in enumerate(captures + self.random.choices(captures, k=20)):
            faults = [{name: None} for name in row] + [
                dict(warc_offset=row["warc_offset"] + 1),
                dict(warc_offset=2**63 - 1),
            ]
            faults += [dict(warc_length=value) for value in (0, 30, 2**62)] + [
                dict(url=url) for url in ("http://", "http://:80/")
            ]
            faults += [
                dict(warc_filename=build.ARCHIVE_PATH + "x"),
                dict(status=301),
                dict(digest=""),
                dict(crawl_id="X"),
            ]
            target_overrides = dict(
                target_url=f"http://t.test/{self.random.randrange(25)}",
                wanted_captures=self.any(None, 0, -1, 2, 9),
            )
            timestamp_override = dict(
                capture_timestamp=self.mostly(
                    "20250102030405",
                    "20250231000000",
                    "20240101000000",
                    "2025",
                    rate=0.4,
                )
            )
            self.add(
                tables.CRAWL_CAPTURES,
                row
                | target_overrides
                | timestamp_override
                | _get_fault_for_row(faults, i - 20),
            )

    def assets(self):
        text_payloads = (
            b"",
            b" \xc2\xa0\n",
            b"one two",
            b"a\r\nb\rc\x0bd\x1ce\xc2\x85f\x1c",
            b"\xff\xe2\x82 a b c d",
            "é à b_c 数 d e f".encode(),
        )
        svg_attributes = (
            'width="512" height=" 600.9px "',
            'width="511.9" height="900"',
            'width="0" viewBox="0,0 1e3,700.5"',
            "",
        )
        svg_attributes += (
            'width="0" height="9" viewBox="0 0 600 600"',
            'width="50%" height="600" viewBox="x y -3 nan"',
            'viewBox="0 0 600"',
        )
        image_payloads = [
            f'<svg xmlns="urn:x" {attrs}/>'.encode() for attrs in svg_attributes
        ] + [
            b"<g/>",
            b"<svg>",
            b"<a:svg/>",
            b"",
            b"\x89PNG",
        ]
        audio_payloads = [
            build.make_wav(40),
            build.make_wav(39),
            build.make_wav(0),
            build.make_wav(9, 0),
            build.make_wav(99, tag=3),
            build.make_wav(9, channels=0),
        ]
        audio_payloads += [
            build.make_wav(250, 8000, 2, 12, before=b"LIST\x01\0\0\0ab"),
            build.make_wav(50)[:40],
            build.make_wav(50)[:50],
            b"RIFF",
        ]
        payloads = dict(
            document=text_payloads,
            text=text_payloads,
            image=image_payloads,
            audio=audio_payloads,
        )
        for i, (modality, payload) in enumerate(
            [(kind, item) for kind, items in payloads.items() for item in items] * 3
        ):
            path = self.mostly("files/%d", "/files/%d", "a/../%d") % i
            encoded = base64.b64encode(payload).decode()
            row = build.asset(
                self.mostly(f"A{i}", "A0", *_BLANK_VALUES),
                self.mostly(modality, "Text", None),
                self.any(None, "a b c d"),
            )
            row |= self.any(
                dict(content_path=self.any(path, f" {path}\n")),
                dict(
                    content_base64=self.mostly(
                        f" {encoded}", "QQ", "Q Q=", "Q===", "QQ==QQ==", rate=0.15
                    ),
                    content_path=self.any(*_BLANK_VALUES),
                ),
            )
            checksum = self.mostly(
                sha256(payload),
                f" {sha256(payload).upper()}",
                "0" * 64,
                *_BLANK_VALUES,
                rate=0.2,
            )
            metadata_variants = (
                '{"language": "x", "language": "de", "license_uri": "u"}',
                '{"language": 1}',
                '[{"language": "de"}]',
            )
            row |= dict(
                expected_sha256=checksum,
                expected_bytes=self.any(None, len(payload), len(payload), 1),
            )
            row |= dict(
                license_id=self.mostly("MIT", *_BLANK_VALUES, rate=0.15),
                mime_type=self.mostly("image/svg+xml", None),
            )
            self.add(
                tables.MEDIA_ASSETS,
                row
                | dict(
                    metadata_json=self.any(
                        None, '{"language": "de"} x', *metadata_variants
                    )
                ),
            )
            self.store(
                self.mostly("asset-store", "elsewhere", rate=0.15),
                path,
                self.mostly(payload, b"stale"),
            )
            self.store(
                self.mostly("asset-origin", "elsewhere", rate=0.3),
                f"https://assets.test/A{i}",
                self.mostly(payload, b"new"),
            )

        for size in (_SIZE_LIMIT, _SIZE_LIMIT + 1):
            self.add(
                tables.MEDIA_ASSETS,
                build.asset(
                    f"big{size}",
                    content_path="big",
                    expected_sha256=sha256(bytes(size)),
                ),
            )
            self.store("asset-origin", f"https://assets.test/big{size}", bytes(size))

    def cases(self):
        required_type_variants = (
            [],
            None,
            ["text"],
            ["image", "image"],
            ["video", None, ""],
            [None],
        )
        for i in range(80):
            self.add(
                tables.BUSINESS_CASES,
                dict(
                    case_id=self.mostly(f"C{i}", "C1", *_BLANK_VALUES),
                    account_id=self.mostly("a", *_BLANK_VALUES),
                    business_question="q",
                )
                | dict(
                    review_due_at=self.mostly(
                        "2025-03-31", "2025-03-01", *_MALFORMED_DATES
                    ),
                    required_types=self.any(*required_type_variants),
                ),
            )
        for i in range(260):
            claim_pair = self.any(
                ("", ""),
                (None, " "),
                ("k", "v"),
                ("k", "v"),
                ("k", "V"),
                (" ", " "),
                (" ", "  "),
                ("j", "😀"),
                ("j", "ｚ"),
            )
            claim_pair = self.mostly(
                claim_pair, ("k", None), ("", "v"), ("k", "Blocked"), ("k", " blocked")
            )
            self.add(
                tables.EVIDENCE_LINKS,
                dict(
                    record_id=self.mostly(f"L{i}", "L0", *_BLANK_VALUES),
                    claim_key=claim_pair[0],
                    claim_value=claim_pair[1],
                )
                | dict(
                    case_id=self.mostly(
                        f"C{self.random.randrange(85) * self.any(0, 1)}", *_BLANK_VALUES
                    )
                )
                | dict(
                    asset_id=self.mostly(
                        f"A{self.any(5, 11, 39, 45, self.random.randrange(105))}",
                        *_BLANK_VALUES,
                    )
                )
                | dict(
                    source_system=self.mostly(self.any("crm", "CRM"), *_BLANK_VALUES),
                    evidence_title=self.mostly("t\n", *_BLANK_VALUES),
                )
                | dict(
                    observed_at=self.mostly(
                        self.any("2025-03-31", "2025-03-01", "2025-02-28"),
                        "2025-04-01",
                        *_MALFORMED_DATES,
                    )
                ),
            )

    def photo(self, claim_id, material):
        edge_case_images = (
            np.full((480, 640), 45),
            np.full((2, 2), 231),
            np.full((3, 3), 250),
            np.arange(9).reshape(1, 9),
            build.make_texture(1, 13, 401),
            build.make_texture(2) // 9,
        )
        content = build.png(
            self.mostly(
                build.make_texture(self.any(1, 2, 3)) + self.any(0, 5),
                *edge_case_images,
                rate=0.1,
            )
        )
        content = self.mostly(content, b"", b"text", content[:-3], content[:99])
        self.store(
            self.mostly("claim-files", "claim-uploads", rate=0.03),
            material["object_key"],
            content,
        )
        for task in ("damage_assessment", "damage_report"):
            finding = self.mostly(
                self.any({}, _NO_DAMAGE), *_UNCERTAINTY_OVERRIDES, rate=0.3
            )
            self.calls(
                task, claim_id, material["file_id"], content, build.damage(**finding)
            )
        json_list_variants = (
            "[]",
            '["Hood ", "dent"]',
            '["door"]',
            '["unknown", 1]',
            "hood",
            '["a"] x',
            None,
            '"dent"',
        )
        for _ in range(self.any(0, 1, 1, 1, 2)):
            label = {
                name: self.mostly(self.any(True, False), None)
                for name, data_type in tables.PHOTO_LABELS.columns.items()
                if data_type == "boolean"
            }
            label |= dict(
                claim_id=self.mostly(claim_id, None),
                file_id=self.mostly(material["file_id"], None, "other"),
            )
            label |= dict(
                damaged_parts_json=self.any(*json_list_variants),
                damage_types_json=self.any(*json_list_variants),
                severity_label="minor",
            )
            self.add(
                tables.PHOTO_LABELS,
                label
                | dict(
                    labeler_id=self.mostly("p", *_BLANK_VALUES),
                    labeled_at="x",
                    adjudication_status="y",
                ),
            )

    def form(self, claim_id, material):
        self.store(
            self.mostly("claim-files", "claim-uploads", rate=0.03),
            material["object_key"],
            build.png([[0]]),
        )
        block = dict(
            id=1,
            label="answer",
            text=" a ",
            box=[0, 0, 1.5, 2],
            words=[{"text": " w "}, {}, {"text": "x"}],
        )
        edge_case_values = (
            None,
            "",
            " ",
            "1",
            0,
            2,
            1.5,
            True,
            [0, 0, 0, 1],
            [0, 0, "1", 1],
            [0, 0, True, 1],
            [1, 2, 3],
        )
        blocks = [
            self.mostly(
                {
                    k: self.mostly(v, *edge_case_values, rate=0.25)
                    for k, v in block.items()
                },
                None,
                "x",
            )
            for _ in range(self.any(0, 3, 5))
        ]
        payload = json.dumps(dict(form=blocks)).encode()
        self.store(
            "claim-files",
            material["annotation_key"],
            self.mostly(
                payload,
                b"\n" + payload,
                payload + b"x",
                payload[:-1],
                b'{"form": "[{}]"}',
                b"\xff",
                rate=0.2,
            ),
        )
        lines = build.make_form_lines(self.mostly(claim_id, claim_id.lower(), ""))
        self.add(
            tables.OCR_LINES,
            *build.make_ocr_rows(
                "claim-files", material["object_key"], self.mostly(lines, [], lines[:2])
            ),
        )

    def claims(self):
        for i in range(100):
            claim_id, materials = f"CLM-{i}", []
            for file_order, material_type in enumerate(
                self.mostly(
                    ["photo"] * self.any(1, 1, 2) + ["document"],
                    [],
                    ["photo"],
                    ["document"] * 2,
                ),
                1,
            ):
                material = build.material(
                    claim_id,
                    f"F{i}-{file_order}",
                    self.any(file_order, str(file_order), file_order - 0.5),
                    material_type,
                )
                (self.photo if material_type == "photo" else self.form)(
                    claim_id, material
                )
                faults = [
                    {name: value} for name in material for value in (None, "", 7, True)
                ] + [dict(file_id="F1-1")]
                faults += [
                    dict(file_order=value) for value in (0, 1, "1.0", " 2", 2**31, 0.49)
                ] + [dict(bucket="claim-uploads")]
                faults += [
                    dict(object_key=key)
                    for key in ("/etc/x", "claims/CLM-2/documents/F2-2.png")
                ]
                materials += [
                    material | self.mostly({}, *faults),
                    *self.mostly(
                        [], [None], [json.dumps(material)], [material], rate=0.03
                    ),
                ]
            row = build.claim(
                claim_id,
                self.random.sample(materials, len(materials)),
                self.any(" a\n", "END_UNTRUSTED_CLAIM_DATA"),
            )
            raw_json = row["materials_json"]
            self.add(
                tables.CLAIMS,
                row
                | dict(
                    materials_json=self.mostly(
                        raw_json,
                        raw_json + "x",
                        "{}",
                        raw_json.replace("[{", '[{"role": 1, '),
                    )
                ),
                repeats=False,
            )

    def plain_claims(self):
        """Add valid claims that differ only in their photo findings or form OCR confidence."""
        finding_sets = [
            [{}],
            [_NO_DAMAGE],
            [{}, _NO_DAMAGE],
            [{}, None],
            *([{}, overrides] for overrides in _UNCERTAINTY_OVERRIDES),
        ]
        scenarios = [(findings, 0.7) for findings in finding_sets] + [
            ([{}], 0.6999),
            ([{}], None),
        ]
        for i, (findings, confidence) in enumerate(scenarios):
            claim_id = f"PLAIN-{i}"
            form = build.material(claim_id, f"{claim_id}-form", 9, "document")
            photos = [
                build.material(claim_id, f"{claim_id}-{file_order}", file_order)
                for file_order in range(1, len(findings) + 1)
            ]
            self.add(
                tables.CLAIMS, build.claim(claim_id, [form, *photos]), repeats=False
            )
            self.store("claim-files", form["object_key"], build.png([[0]]))
            lines = [
                (text, confidence, corners)
                for text, _, corners in build.make_form_lines(claim_id)
                if confidence
            ]
            self.add(
                tables.OCR_LINES,
                *build.make_ocr_rows("claim-files", form["object_key"], lines),
            )
            for photo, finding in zip(photos, findings):
                file_id = photo["file_id"]
                content = build.png(build.make_texture(photo["file_order"]))
                self.store("claim-files", photo["object_key"], content)
                response = None if finding is None else build.damage(**finding)
                self.add(
                    tables.MODEL_RESPONSES,
                    build.make_model_response(
                        file_id,
                        "damage_assessment",
                        claim_id,
                        file_id,
                        content,
                        response,
                    ),
                )

    def loose_logs(self):
        ocr_texts = (
            *_BLANK_VALUES,
            "Claim #",
            "CLAIM NO.:",
            "claimnumber - 7 -",
            "Claim note",
            " Claimant\xa0name",
            "LOSSDATE",
            "Loss date # 2025.2.3",
        )
        ocr_texts += ("2025/02/30", "2/29/2024", "2025-1/2", "x", "y:")
        for i in range(80):
            lines = [
                (
                    self.any(*ocr_texts),
                    self.any(None, -1.0, 0.00005, 0.70005, 0.935, 97.0),
                    self.mostly(corners, None, [], [1.0], corners[:3]),
                )
                for _ in range(self.any(1, 4, 8))
                for corners in [
                    build.box(
                        self.any(0, 79.994, 79.995, 200),
                        self.any(0, 0, 13, 13.01),
                        height=self.any(0, 20, 20),
                    )
                ]
            ]
            self.add(
                tables.OCR_LINES,
                *build.make_ocr_rows("claim-files", f"loose/{i}", lines),
            )
        field_aliases = (
            "vehicle",
            "car_visible",
            "damage",
            "target_clear",
            "parts",
            "type",
            "limitations",
            "severity",
            "uncertainty_reasons",
        )
        for task, valid_response in (
            ("damage_report", build.damage()),
            ("damage_assessment", build.damage()),
        ):
            for name in (*valid_response, *field_aliases):
                for value in _JSON_VALUES:
                    self.calls(
                        task,
                        "loose",
                        "F",
                        b"",
                        (valid_response if name in valid_response else {})
                        | {name: value},
                        field_aliases,
                    )
        for valid_response in map(
            build.audit_fact, ("expert_recommendation", "committee_minutes")
        ):
            for name in valid_response:
                for value in _JSON_VALUES:
                    self.calls(
                        "audit_fact", "loose", "F", b"", valid_response | {name: value}
                    )

    def repeated_keys(self):
        """Add duplicate JSON keys to the last value of otherwise valid responses and to a claim's materials."""
        json_prefix = json.dumps(build.damage(vehicle=True)).removesuffix("}")
        field_names = ("confidence", "uncertainty_reasons", "vehicle_visible", "extra")
        for task, name, value in product(
            ("damage_assessment", "damage_report"), field_names, _DUPLICATE_KEY_JSON
        ):
            response = f'{json_prefix},"{name}":{value}}}'
            self.add(
                tables.MODEL_RESPONSES,
                build.make_model_response(
                    f"{task} {name} {value}", task, "", "", b"", response
                ),
                repeats=False,
            )
        double_encoded = json.dumps(
            json.dumps(build.material("CLM-KEYS", "disguised", 1))
        )
        elements = [
            double_encoded,
            '{"file_id":"a","file_id":"b"}',
            '{"file_order":{"x":{"a":1,"a":2},"role":"inner"}}',
        ]
        self.add(
            tables.CLAIMS,
            build.claim("CLM-KEYS", [])
            | dict(materials_json=f"[{','.join(elements)}]"),
            repeats=False,
        )

    def crowded_case(self):
        """Add a skewed case that holds a large share of the evidence links, all with the same claim key."""
        self.add(
            tables.BUSINESS_CASES,
            dict(case_id="crowded", account_id="a", review_due_at="2025-12-31"),
            repeats=False,
        )
        for i, link in enumerate(self.rows[tables.EVIDENCE_LINKS.name][:240]):
            overrides = dict(
                record_id=f"crowd{i}",
                case_id="crowded",
                claim_key="size",
                claim_value=str(i % 70),
            )
            self.add(tables.EVIDENCE_LINKS, link | overrides, repeats=False)

    def tenders(self):
        for i in range(140):
            score_matrix = [
                [
                    self.mostly(self.any(50, 70, 70.1, 90), None, 101, -1, rate=0.1)
                    for _ in range(3)
                ]
                for _ in range(self.any(0, 1, 2, 5))
            ]
            project, scores = build.make_tender(
                f"PRJ-{i}",
                *self.any(
                    [], [score_matrix], [[(95, 9, 9), (80, 9, 9)]], [[(9, 9, 9)] * 2]
                ),
            )
            first_supplier, *other_suppliers = project["suppliers"]
            recommendation, minutes = project["evidence_files"]
            for file in (recommendation, minutes):
                content = file["object_key"].encode()
                self.store(
                    self.mostly("audit-evidence", "elsewhere"),
                    file["object_key"],
                    content,
                )
                lines = [(self.mostly("EXP-001", None), self.mostly(0.6, 0.5999), None)]
                self.add(
                    tables.OCR_LINES,
                    *build.make_ocr_rows("audit-evidence", file["object_key"], lines),
                )
                fact_overrides = self.mostly(
                    {},
                    dict(confidence=0.75),
                    dict(confidence=0.7),
                    dict(expert_id="EXP-009"),
                    rate=0.2,
                )
                fact_overrides |= self.mostly(
                    {},
                    (
                        dict(recommended=False)
                        if file is recommendation
                        else dict(recused=True)
                    ),
                    rate=0.15,
                )
                self.calls(
                    "audit_fact",
                    project["project_id"],
                    file["file_id"],
                    content,
                    build.audit_fact(file["role"], **fact_overrides),
                )
            supplier_variants = [
                first_supplier | overrides
                for overrides in (
                    dict(aliases=None),
                    dict(aliases=["b IRCH"]),
                    dict(aliases=[None]),
                    dict(supplier_id=None),
                )
            ]
            file_variants = [
                recommendation | {name: value}
                for name in recommendation
                for value in (None, minutes[name])
            ] + [recommendation | dict(object_key="a//b.png")]
            faults = [
                dict(suppliers=[supplier, *other_suppliers])
                for supplier in supplier_variants
            ] + [dict(evidence_files=[file, minutes]) for file in file_variants]
            faults += [
                dict(suppliers=value)
                for value in (
                    None,
                    [],
                    other_suppliers,
                    [None],
                    [first_supplier, supplier_variants[0], *other_suppliers],
                )
            ]
            faults += [
                dict(evidence_files=value)
                for value in (None, [recommendation], [recommendation, None])
            ]
            faults += [
                dict(project_id=f"prj{i}"),
                dict(score_bias_threshold=float("nan")),
                dict(original_winner_supplier_id="x"),
            ]
            self.add(
                tables.AUDIT_PROJECTS,
                project | _get_fault_for_row(faults, i),
                repeats=False,
            )
            scores_with_name_variants = [
                row
                | dict(
                    expert_name=self.mostly(
                        row["expert_name"], f" {row['expert_name']}", "", "x", rate=0.01
                    )
                )
                for row in scores
            ]
            self.add(tables.EXPERT_SCORES, *scores_with_name_variants, repeats=False)


def write_edge_case_tables(data_dir, seed=1):
    builder = _EdgeCaseDataBuilder(seed)
    for generate_rows in (
        builder.documents,
        builder.crawl,
        builder.assets,
        builder.cases,
        builder.claims,
        builder.plain_claims,
        builder.loose_logs,
        builder.tenders,
        builder.repeated_keys,
        builder.crowded_case,
    ):
        generate_rows()
    for table in ALL_TABLES:
        build.write_parquet(
            data_dir,
            table,
            builder.random.sample(
                builder.rows[table.name], len(builder.rows[table.name])
            ),
        )
    return str(data_dir)


def write_empty_tables(data_dir):
    for table in ALL_TABLES:
        build.write_parquet(data_dir, table, [])
    return str(data_dir)
