"""The evidence graph and claim disposition jobs. The services and their answers are made up for the tests."""

import json
import uuid
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from proofmill.cli import main
from proofmill.errors import DataQualityError
from proofmill.operators.claims.decisions import check_dispositions
from proofmill.operators.claims.packets import material_facts
from proofmill.operators.evidence_graph import files, manifests
from proofmill.operators.evidence_graph.classifier import score_held_out
from proofmill.operators.inference.services import ModelSettings
from proofmill.operators.quality import require_schema, collect_violation_counts
from proofmill.plans import evidence_graph, model_review
from proofmill.plans.evidence_graph import GraphOptions
from proofmill.plans.services import Services
from proofmill.sources.files import read_record_fields
from proofmill.sources.objects import select_bucket_objects, open_objects
from proofmill.sources.releases import current_release
from proofmill.sources.tables import CLAIMS, OCR_LINES, PHOTO_LABELS, STORED_OBJECTS
from tests.support import builders as build
from tests.support.compare import collect_by_key, collect_rows


def store_files(folder, materials, contents):
    for material, content in zip(materials, contents):
        (path := folder / "claim-files" / material["object_key"]).parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_bytes(content)
        if "annotation_key" in material:
            Path(f"{path}.json").write_text(
                json.dumps(
                    {"form": [dict(id=0, label="answer", text="a", box=[0, 0, 9, 9])]}
                )
            )


@pytest.fixture
def seven_photos(spark, tmp_path):
    """Create a claim with a form and seven photos: good, dark, blurred, small, corrupt, and a duplicate pair."""
    gradient = np.tile(np.arange(640) // 4 + 40, (480, 1))
    images = dict(
        good=build.make_texture(1),
        dark=build.make_texture(2) // 5,
        blurred=gradient,
        small=build.make_texture(3, 240, 180),
    )
    photos = {
        name: build.png(pixels)
        for name, pixels in (
            images | dict(first=build.make_texture(4), again=build.make_texture(4) + 9)
        ).items()
    }
    photos["corrupt"] = b"no image"
    materials = [
        build.material("CLM-1", name, order) for order, name in enumerate(photos, 1)
    ]
    materials.append(build.material("CLM-1", "form", 8, "document"))
    store_files(tmp_path, materials, [*photos.values(), build.png([[0]])])
    labels = [
        dict(
            claim_id="CLM-1",
            file_id=name,
            usable_for_review=name in ("good", "first", "again"),
        )
        for name in photos
    ]
    claims_path = build.write_parquet(
        tmp_path, CLAIMS, [build.claim("CLM-1", materials)]
    )
    return (
        claims_path,
        str(tmp_path),
        build.write_parquet(tmp_path, PHOTO_LABELS, labels),
    )


def test_baseline_run_creates_review_tasks_and_drops_semantic_tables(
    spark, seven_photos, output
):
    claims_path, store_path, labels_path = seven_photos
    services = Services(
        model_client=lambda: lambda prompt, image, settings: json.dumps(build.damage())
    )
    semantic_release = evidence_graph.run(
        spark,
        claims_path,
        store_path,
        output,
        labels_path,
        GraphOptions("semantic_strict"),
        services,
    )
    assert [
        semantic_release.rows(name)
        for name in ("photo_model_runs", "photo_damage_evidence", "damage_model_eval")
    ] == [6, 6, 6]
    for node in collect_rows(semantic_release.table("evidence_nodes", "jsonl")):
        assert list(payload := json.loads(node["payload_json"])) == sorted(payload)

    assert (
        main(
            ["evidence-graph", claims_path, store_path, output, "--labels", labels_path]
        )
        == 0
    )
    release = current_release(spark, output)
    expected_tasks = dict.fromkeys(("dark", "blurred", "small"), "photo_quality_review")
    expected_tasks |= dict(
        corrupt="photo_decode_review", again="duplicate_photo_review"
    )
    assert (
        collect_by_key(release.table("review_tasks"), "source_file_id", "task_type")
        == expected_tasks
    )
    scores = release.table("photo_quality_eval").first()
    assert (
        scores.true_positive,
        scores.true_negative,
        scores.precision,
        scores.recall,
        scores.f1,
    ) == (4, 3, 1, 1, 1)
    assert not list(Path(str(release.folder)).glob("photo_model_runs*"))
    assert (release.folder / "validation_report.json").read_json()["inputs"][
        "null_boolean"
    ] == 7


@pytest.mark.parametrize(
    "options, problem",
    [
        (GraphOptions("semantic_strict", max_model_errors=5), "6 model runs"),
        (GraphOptions(strict=True), "null_boolean"),
    ],
)
def test_strict_run_fails_on_model_errors_or_invalid_labels(
    spark, seven_photos, output, options, problem
):
    claims_path, store_path, labels_path = seven_photos
    services = Services(
        model_client=lambda: lambda prompt, image, settings: "I cannot tell."
    )
    with pytest.raises(DataQualityError, match=problem):
        evidence_graph.run(
            spark, claims_path, store_path, output, labels_path, options, services
        )
    assert not Path(output).exists()


@pytest.mark.parametrize(
    "lines, problem",
    [(0, "no_claims"), (1, r"missing_fields \(1\)"), (2, r"duplicate_claim_id \(1\)")],
)
def test_strict_run_rejects_invalid_claims_before_decoding(
    spark, seven_photos, tmp_path, output, lines, problem
):
    claims_path, store_path, _ = seven_photos
    record = (
        spark.read.parquet(claims_path)
        .select("claim_id", "materials_json")
        .first()
        .asDict()
    )
    (tmp_path / "claims.jsonl").write_text(f"{json.dumps(record)}\n\n" * lines)
    services = Services(decoder=lambda *_: (tmp_path / "decoded").touch())
    with pytest.raises(DataQualityError, match=problem):
        evidence_graph.run(
            spark,
            f"{tmp_path}/claims.jsonl",
            store_path,
            output,
            None,
            GraphOptions(strict=True),
            services,
        )
    assert not (tmp_path / "decoded").exists()


def test_validates_raw_claim_records(spark, tmp_path):
    def make_manifest(name, *lines):
        (tmp_path / f"{name}.jsonl").write_text("\n \n".join(lines))
        return read_record_fields(spark, f"{tmp_path}/{name}.jsonl", "claim_id")

    claims_df = make_manifest(
        "claims",
        '{"claim_id": "a", "note": null}',
        '{"claim_id": "a"}',
        "{}",
        '{"claim_id": "", "note": 1}',
    )
    files_df = make_manifest(
        "files",
        *['{"claim_id": "A"}'] * 2,
        '{"claim_id": "a"}',
        '{"claim_id": ""}',
        "{}",
    )
    violations_df = manifests.check_claim_records(
        claims_df, files_df, ["note", "claim_id"]
    )
    assert sorted(map(tuple, violations_df.collect())) == [
        ("duplicate_claim_id", "a", 2, []),
        ("missing_fields", "", 1, ["claim_id", "note"]),
        ("missing_fields", "a", 1, ["note"]),
        ("unknown_claim", "A", 2, []),
    ]
    with pytest.raises(DataQualityError, match="no_claims.*no_files"):
        manifests.require_valid_records(
            manifests.check_claim_records(*[make_manifest("empty")] * 2)
        )
    with pytest.raises(Exception, match="malformed JSON line in .*cut.jsonl"):
        manifests.check_claim_records(
            claims_df, make_manifest("cut", '{"claim_id": "a"')
        ).collect()


@pytest.mark.parametrize("times", [0, 2], ids=["dropped", "doubled"])
def test_missing_or_duplicate_file_row_blocks_publishing(
    spark, seven_photos, output, monkeypatch, times
):
    original_file_inventory = files.file_inventory

    def faulty_file_inventory(*args):
        explode_expr = (
            f"explode(array_repeat(0, if(file_id = 'dark', {times}, 1))) AS copy"
        )
        return original_file_inventory(*args).selectExpr("*", explode_expr).drop("copy")

    monkeypatch.setattr(files, "file_inventory", faulty_file_inventory)
    with pytest.raises(
        DataQualityError,
        match=r"not_one_row_per_file \(1\), not_one_row_per_photo \(1\)",
    ):
        evidence_graph.run(spark, *seven_photos[:2], output)
    assert not Path(output).exists()


def test_model_responses_are_cached_per_model_version(
    spark, seven_photos, tmp_path, output
):
    def fake_client(prompt, image, settings):
        assert (
            "untrusted" in settings.system_message
            and "confidence" in settings.reply_schema["required"]
        )
        (tmp_path / f"asked-{settings.model_version}-{uuid.uuid4().hex}").touch()
        is_small = build.png(build.make_texture(3, 240, 180)) == image
        parts = {
            "1": ["hood", "door"],
            "2": ["door", "hood", "hood"],
            "3": ["roof"] if is_small else ["door", "hood"],
        }
        return json.dumps(build.damage(damaged_parts=parts[settings.model_version]))

    def run_review(*versions):
        services = Services(
            model_client=lambda: fake_client, call_journal=str(tmp_path / "calls")
        )
        models = [
            replace(services, model=ModelSettings(model_version=version, tasks=1))
            for version in versions
        ]
        release = model_review.run(
            spark, *seven_photos[:2], output, models, max_model_errors=0
        )
        assert {
            row["model_version"]
            for row in collect_rows(release.table("photo_damage_evidence", "jsonl"))
        } == {*versions}
        (join_key,) = release.manifest["tables"]["photo_model_runs"]["key"]
        assert (
            release.table("photo_damage_evidence")
            .join(release.table("photo_model_runs"), join_key)
            .count()
            == 12
        )
        return [
            row["file_id"]
            for row in collect_rows(release.table("review"))
            if row["changed"]
        ]

    assert (run_review("1", "2"), run_review("1", "3")) == ([], ["small", "small"])
    assert [len(list(tmp_path.glob(f"asked-{version}-*"))) for version in "123"] == [
        6,
        6,
        6,
    ]
    replay_args = [
        "model-review",
        *seven_photos[:2],
        output,
        "--call-journal",
        str(tmp_path / "calls"),
        "--strict",
    ]
    assert (
        main(
            [*replay_args, "--challenger", "vision-model", "--challenger-version", "4"]
        )
        == 1
    )


def test_decodes_only_objects_with_valid_locators(spark):
    valid, invalid, unlisted = (
        build.material("CLM-1", *file)
        for file in (("valid", 1), ("refused", 0), ("unlisted", 2))
    )
    contents = {
        material["object_key"]: material["file_id"].encode()
        for material in (valid, invalid, unlisted)
    }
    objects_df = build.create_df(
        spark, STORED_OBJECTS, build.stored("claim-files", contents)
    )
    claims_df = build.create_df(spark, CLAIMS, [build.claim("CLM-1", [valid, invalid])])

    def decoder(content, upright):
        assert content == b"valid"
        return np.zeros((9, 9), np.uint8)

    facts_df = material_facts(
        claims_df, objects_df, build.create_df(spark, OCR_LINES, []), decoder=decoder
    )
    assert facts_df.first().readable_photo_count == 1
    keys_df = spark.createDataFrame([(valid["object_key"],)] * 2, "object_key string")
    for threshold, join_strategy in (
        (10**6, "BroadcastHashJoin"),
        (0, "SortMergeJoin"),
    ):
        matched_df = select_bucket_objects(
            objects_df, "claim-files", keys_df, broadcast_bytes=threshold
        )
        assert [row.content for row in matched_df.collect()] == [b"valid"]
        assert (
            join_strategy in matched_df._jdf.queryExecution().executedPlan().toString()
        )


def test_open_objects_does_not_copy_file_contents(spark, seven_photos):
    keys_df = spark.createDataFrame(
        [("claim-files", "claims/CLM-1/photos/corrupt.jpg")],
        "bucket string, object_key string",
    )
    objects_df = open_objects(spark, seven_photos[1], keys_df)
    assert (
        objects_df.first().content == b"no image"
        and "content" not in spark.read.parquet(*objects_df.inputFiles()).columns
    )


def test_warnings_fail_run_only_with_fail_on_warnings(spark, tmp_path, output):
    claims_df = build.create_df(spark, CLAIMS, [build.claim("CLM-1", [])])
    with pytest.raises(DataQualityError, match="no_documents .*no_photos"):
        evidence_graph.run(
            spark,
            claims_df,
            str(tmp_path),
            output,
            options=GraphOptions(strict=True, fail_on_warnings=True),
        )
    release = evidence_graph.run(
        spark, claims_df, str(tmp_path), output, options=GraphOptions(strict=True)
    )
    assert (
        release.table("claim_summary").first().claim_packet_status
        == "missing_required_materials"
    )


def test_supports_separate_file_manifest(spark, seven_photos, tmp_path, output):
    claims_path, store_path, _ = seven_photos
    file_records = [
        row | dict(claim_id="CLM-1")
        for row in json.loads(spark.read.parquet(claims_path).first().materials_json)
    ]
    orphan_record = file_records[0] | dict(claim_id="CLM-2", file_id="stray")
    (tmp_path / "files.jsonl").write_text(
        "\n".join(map(json.dumps, [orphan_record, *reversed(file_records)]))
    )
    (tmp_path / "claims.jsonl").write_text('{"claim_id": "CLM-1"}')
    command = [
        "evidence-graph",
        f"{tmp_path}/claims.jsonl",
        store_path,
        output,
        "--files",
        f"{tmp_path}/files.jsonl",
    ]
    assert [main([*command, "--strict"]), main(command)] == [1, 0]
    release = current_release(spark, output)
    assert sorted(collect_by_key(release.table("review_tasks"), "source_file_id")) == [
        "again",
        "blurred",
        "corrupt",
        "dark",
        "small",
    ]
    assert collect_by_key(
        release.table("quarantined_materials"), "file_id", "problem"
    ) == {"stray": "unknown_claim"}


FINDINGS = {
    "approve_for_payment": build.damage(),
    "deny_claim": build.damage(
        damage_visible=False, damaged_parts=[], damage_types=[], severity_hint="none"
    ),
    "manual_review": build.damage(
        finding_determinate=False, evidence_limitations=["occlusion"]
    ),
    "request_more_materials": build.damage(),
}


@pytest.fixture
def four_claims(spark, tmp_path):
    """Create a claim named after each disposition, plus stubs for live services. The last form is missing a field."""
    claims, responses, ocr_lines = [], {}, {}
    for index, (name, finding) in enumerate(FINDINGS.items()):
        materials = [
            build.material(name, "photo", 1),
            build.material(name, "form", 2, "document"),
        ]
        photo = build.png(build.make_texture(index))
        scan = build.png([[index]])
        store_files(tmp_path, materials, [photo, scan])
        claims.append(build.claim(name, materials))
        responses[photo], ocr_lines[scan] = (
            json.dumps(finding),
            build.make_form_lines(name)[: 2 if index == 3 else 3],
        )
    services = Services(
        ocr_engine=lambda: ocr_lines.get,
        model_client=lambda: lambda prompt, image, settings: responses[image],
        call_journal=str(tmp_path / "calls"),
    )
    return build.create_df(spark, CLAIMS, claims), str(tmp_path), services


def test_output_checks_detect_all_disposition_violations(spark):
    invalid_df = spark.sql(
        """SELECT explode(array('a', 'a')) AS claim_id, 'pay' AS disposition, 1.5 AS disposition_confidence,
        ' ' AS primary_reason_code, 'r' AS reason_summary, 'n' AS next_action, '[]' AS supporting_facts_json,
        'c' AS created_by, timestamp(NULL) AS decided_at"""
    )
    assert set(
        collect_violation_counts(
            check_dispositions(invalid_df, spark.sql("SELECT 'b' AS claim_id"))
        ).values()
    ) == {2}
    with pytest.raises(DataQualityError, match="schema"):
        require_schema(invalid_df.select("claim_id"), "claim_id int", "dispositions")


def compute_roc_auc(rows, score_col):
    positives, negatives = (
        np.array([row[score_col] for row in rows if row["label"] == label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_classifier_outperforms_rules_without_label_leakage(spark):
    examples_df = spark.range(0, 1200, 1, 1).selectExpr(
        "string(id) AS file_id",
        "'claim' AS claim_id",
        "id % 4 = 0 AS held_out",
        "double(pmod(hash(id, 1), 2)) AS rule_score",
        "array(rule_score, pmod(hash(id, 2), 100) / 50) AS measures",
        "measures[0] + measures[1] + pmod(hash(id, 3), 100) / 100 > 2 AS label",
    )
    scored_rows = collect_rows(score_held_out(examples_df))
    assert compute_roc_auc(scored_rows, "review_probability") > max(
        0.9, compute_roc_auc(scored_rows, "rule_score")
    )

    flipped_df = score_held_out(
        examples_df.selectExpr("* EXCEPT (label)", "label != held_out AS label")
    )
    assert collect_by_key(flipped_df, "file_id", "review_probability") == {
        row["file_id"]: row["review_probability"] for row in scored_rows
    }
    assert {
        row["review_probability"]
        for row in collect_rows(score_held_out(examples_df.filter("label OR held_out")))
    } == {1.0}
