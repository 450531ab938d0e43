"""Tests for the asset snapshot, training release and case governance jobs."""

import json
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from proofmill.cli import main
from proofmill.errors import DataQualityError
from proofmill.operators.assets.snapshots import mirror_downloader
from proofmill.operators.governance.cases import merge_context_pages
from proofmill.plans import asset_snapshot, case_governance, training_release
from proofmill.sources import tables
from proofmill.sources.files import write_table
from proofmill.sources.pins import Pin, digest_inputs
from proofmill.sources.releases import current_release
from tests.models import assets, governance
from tests.support.builders import asset, create_df, sha256, stored, make_wav
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows

FILES = {
    "readme": ("document", b"A title\n\nA paragraph."),
    "note": ("text", b"five words are quite enough"),
    "poster": ("image", b'<svg width="800" height="600"/>'),
    "icon": ("image", b'<svg viewBox="0 0 136 168"/>'),
    "chime": ("audio", make_wav(115_200, 48_000)),
}
CATALOG = [
    asset(
        name,
        modality,
        content_path=name,
        expected_sha256=sha256(content),
        mime_type="image/svg+xml",
    )
    for name, (modality, content) in FILES.items()
]


@pytest.fixture
def store(tmp_path):
    (tmp_path / "store/asset-store").mkdir(parents=True)
    for name, (_, content) in FILES.items():
        (tmp_path / "store/asset-store" / name).write_bytes(content)
    return str(tmp_path / "store")


@pytest.fixture
def as_csv(spark, tmp_path):
    def write_csv(table, rows, *drop_columns):
        write_table(
            create_df(spark, table, rows).drop(*drop_columns),
            path := f"{tmp_path}/{table.name}.csv",
        )
        return path

    return write_csv


@pytest.fixture
def origin(spark):
    content_by_url = {
        f"https://assets.test/{name}": content for name, (_, content) in FILES.items()
    }
    return mirror_downloader(
        create_df(spark, tables.STORED_OBJECTS, stored("asset-origin", content_by_url))
    )


def actions(release):
    return collect_by_key(release.table("actions"), "record_id", "action")


def test_every_catalog_row_is_released_rejected_or_quarantined(
    spark, store, as_csv, output
):
    rows = [
        *CATALOG,
        CATALOG[0],
        asset("film", "video"),
        asset("twin"),
        asset("twin", text="another text"),
    ]
    assert (
        main(
            [
                "training-release",
                as_csv(tables.MEDIA_ASSETS, rows, "expected_bytes"),
                store,
                output,
            ]
        )
        == 0
    )
    release = current_release(spark, output)
    released = collect_by_key(
        release.table("training_release"), "record_id", "media_metrics"
    )
    assert sorted(released) == ["chime", "note", "poster", "readme"]
    assert released["chime"] == dict(
        width=None, height=None, duration_seconds=2.4, sample_rate=48_000
    )
    assert collect_by_key(
        release.table("rejected_records"), "record_id", "risk_flags"
    ) == {"icon": ["low_resolution"]}
    assert sorted(
        row["status"] for row in collect_rows(release.table("quarantine"))
    ) == [
        "bad_id",
        "bad_id",
        "unsupported_modality",
    ]
    assert (
        len(release.manifest["inputs"]["catalog"]["sha256"]) == 64
        and release.manifest["policy"]["min_quality_score"] == 0.8
    )


def test_catalog_path_and_hash_columns_are_optional(spark, store, as_csv, output):
    catalog_path = as_csv(
        tables.MEDIA_ASSETS, [asset("inline")], *tables.MEDIA_ASSETS.defaults
    )
    assert (
        training_release.run(spark, catalog_path, store, output, strict=True).rows(
            "training_release"
        )
        == 1
    )


def test_hash_mismatch_fails_pinned_or_strict_release(spark, store, as_csv, output):
    catalog_path = as_csv(tables.MEDIA_ASSETS, CATALOG)
    pin = Pin(
        digest_inputs(spark, {"catalog": catalog_path})["catalog"]["sha256"], rows=5
    )
    assert training_release.run(
        spark, catalog_path, store, f"{output}-before", pin=pin
    ).manifest["snapshot_verified"]
    Path(store, "asset-store/note").write_bytes(b"five words were changed here")
    for run_kwargs in (dict(pin=pin), dict(strict=True)):
        with pytest.raises(DataQualityError, match="hash_mismatch"):
            training_release.run(spark, catalog_path, store, output, **run_kwargs)
    assert not Path(output).exists()


def test_refresh_is_incremental_and_snapshot_feeds_training_release(
    spark, store, origin, output
):
    Path(store, "asset-store/note").write_bytes(b"stale")
    overrides = dict(
        metadata_json='{"z": [1], "license_uri": "old", "source_version": "v1"}',
        license_uri="new",
    )
    catalog_df = create_df(
        spark, tables.MEDIA_ASSETS, [row | overrides for row in CATALOG]
    )
    assert actions(
        asset_snapshot.run(spark, catalog_df, output, origin, store)
    ) == dict.fromkeys(FILES, "kept") | {"note": "fetched"}
    assert set(
        actions(asset_snapshot.run(spark, catalog_df, output, origin)).values()
    ) == {"kept"}
    release = asset_snapshot.run(spark, catalog_df, output, origin, store, refetch=True)
    assert (
        set(actions(release).values()) == {"fetched"}
        and release.manifest["modalities"]["image"] == 2
    )

    assert (
        release.table("catalog").first().metadata_json
        == '{"license_uri":"new","source_version":"v1","z":[1]}'
    )
    assert (
        main(
            [
                "training-release",
                release.path("catalog"),
                output,
                f"{output}-release",
                "--store-is-snapshot",
                "--strict",
            ]
        )
        == 0
    )
    assert current_release(spark, f"{output}-release").rows("training_release") == 4


def test_cli_refreshes_snapshot_from_mirror(spark, sample, output):
    catalog_path = tables.MEDIA_ASSETS.path(sample)
    objects_path = tables.STORED_OBJECTS.path(sample)
    assert (
        main(
            [
                "asset-snapshot",
                catalog_path,
                output,
                "--local-store",
                objects_path,
                "--mirror",
                objects_path,
            ]
        )
        == 0
    )
    assert_same_rows(
        collect_rows(current_release(spark, output).table("actions")),
        assets.asset_snapshot_refresh(sample),
    )


def test_interrupted_refresh_resumes_and_stores_only_verified_files(
    spark, origin, output
):
    def fail_after_other_task_commits(batches):
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline:
            if any(
                pq.read_metadata(part).num_rows
                for part in Path(output).glob("files/*/*.parquet")
            ):
                break
            time.sleep(0.05)
        raise OSError("connection lost")

    def failing_downloader(requests_df):
        downloaded_df = (
            origin(requests_df).filter("NOT endswith(source_uri, 'note')").coalesce(1)
        )
        return downloaded_df.union(
            spark.range(0, 1, 1, 2).mapInArrow(
                fail_after_other_task_commits, downloaded_df.schema
            )
        )

    catalog_df = create_df(
        spark,
        tables.MEDIA_ASSETS,
        [*CATALOG[:4], CATALOG[4] | dict(expected_sha256="0" * 64)],
    )
    with pytest.raises(PySparkException):
        asset_snapshot.run(spark, catalog_df, output, failing_downloader)
    assert current_release(spark, output) is None

    resumed = asset_snapshot.run(spark, catalog_df, output, origin)
    assert actions(resumed) == dict.fromkeys(FILES, "kept") | dict(
        note="fetched", chime="hash_mismatch"
    )
    assert resumed.rows("failed_assets") == 1
    stored_df = spark.read.parquet(f"{output}/files", recursiveFileLookup=True).filter(
        "content IS NOT NULL"
    )
    assert set(collect_by_key(stored_df, "sha256")) == {
        row["expected_sha256"] for row in CATALOG[:4]
    }
    with pytest.raises(DataQualityError, match="hash_mismatch"):
        asset_snapshot.run(spark, catalog_df, output, origin, strict=True)


def make_evidence_link(
    number, case_id, asset_id, observed_at="2025-03-30", claim_value=None
):
    row = dict(
        record_id=f"L{number}",
        case_id=case_id,
        asset_id=asset_id,
        source_system="crm",
        evidence_title="Seen",
    )
    return row | dict(
        observed_at=observed_at,
        claim_key=claim_value and "state",
        claim_value=claim_value,
    )


@pytest.fixture
def four_cases(store, as_csv):
    def write_sources(*extra_links, extra_requirements=()):
        base_requirements = [
            ("fresh", "document"),
            ("fresh", "text"),
            ("torn", "image"),
            ("mute", "audio"),
            ("old", "text"),
        ]
        cases = [
            dict(
                case_id=name,
                account_id="a",
                business_question="q",
                review_due_at="2025-03-31",
            )
            for name in dict(base_requirements)
        ]
        links = [
            make_evidence_link(1, "fresh", "readme", "2025-03-01"),
            make_evidence_link(2, "fresh", "note"),
            make_evidence_link(3, "mute", "note"),
        ]
        links += [
            make_evidence_link(4, "torn", "poster", claim_value="ready"),
            make_evidence_link(5, "torn", "icon", claim_value="blocked"),
        ]
        requirements = [
            dict(case_id=name, evidence_type=kind)
            for name, kind in (*base_requirements, *extra_requirements)
        ]
        return case_governance.CaseSources(
            as_csv(tables.BUSINESS_CASES, cases, "required_types"),
            as_csv(
                tables.EVIDENCE_LINKS,
                [
                    *links,
                    make_evidence_link(6, "old", "note", "2025-02-28"),
                    *extra_links,
                ],
            ),
            as_csv(tables.MEDIA_ASSETS, CATALOG),
            store,
            as_csv(tables.CASE_REQUIREMENTS, requirements),
        )

    return write_sources


def test_cases_are_classified_as_ready_blocked_or_needs_review(
    spark, four_cases, tmp_path, output
):
    *paths, requirements = vars(four_cases()).values()
    (pins := tmp_path / "pins.json").write_text(json.dumps({"links": {"rows": 6}}))
    command = [
        "case-governance",
        *paths,
        output,
        "--requirements",
        requirements,
        "--pins",
        str(pins),
        "--strict",
    ]
    assert main(command) == 0
    release = current_release(spark, output)
    context = collect_by_key(release.table("agent_context"), "case_id")
    states = {name: row["review_state"] for name, row in context.items()}
    assert states == dict(
        fresh="ready", torn="blocked", mute="blocked", old="needs_review"
    )
    assert context["fresh"]["context_text"].startswith(
        "[text/crm] Seen: five words are quite enough\n[document/crm]"
    )
    assert collect_by_key(
        release.table("review_queue"), "queue_position", "case_id"
    ) == {1: "mute", 2: "torn", 3: "old"}
    assert [
        release.rows(name)
        for name in ("evidence_gaps", "evidence_conflicts", "asset_features")
    ] == [1, 1, 4]

    pins.write_text(json.dumps({"links": {"rows": 7}}))
    assert main(command) == 1


@pytest.mark.parametrize(
    "links, requirements, problem",
    [
        ([make_evidence_link(7, "old", "nothing")], [], "unknown_asset"),
        (
            [make_evidence_link(7, "old", "note", "2025-04-01")],
            [],
            "observed_after_review",
        ),
        ([], [("old", "video")], "unsupported_requirement"),
        ([], [("nobody", "text")], "requirement_of_unknown_case"),
    ],
)
def test_strict_governance_fails_on_any_violation(
    spark, four_cases, output, links, requirements, problem
):
    with pytest.raises(DataQualityError, match=rf"checks: {problem} \(1\)$"):
        case_governance.run(
            spark,
            four_cases(*links, extra_requirements=requirements),
            output,
            strict=True,
        )
    assert not Path(output).exists()


def make_case_sources(input_dir):
    inputs = (
        tables.BUSINESS_CASES,
        tables.EVIDENCE_LINKS,
        tables.MEDIA_ASSETS,
        tables.STORED_OBJECTS,
    )
    return case_governance.CaseSources(*(table.path(input_dir) for table in inputs))


def test_strict_governance_fails_on_empty_tables(spark, empty, output):
    with pytest.raises(DataQualityError, match="empty: cases, links, catalog"):
        case_governance.run(spark, make_case_sources(empty), output, strict=True)


def test_large_cases_are_paginated_without_data_loss(spark, awkward, output):
    release = case_governance.run(
        spark, make_case_sources(awkward), output, page_size=4
    )
    pages_df = release.table("agent_context")
    assert max(len(page["evidence_ids"]) for page in collect_rows(pages_df)) == 4
    assert_same_rows(
        collect_rows(merge_context_pages(pages_df)),
        governance.case_evidence_governance(awkward),
    )
    assert release.table("evidence_conflicts").filter("page > 0").count() > 0
    link_count = tables.EVIDENCE_LINKS.load(spark, awkward).distinct().count()
    assert (
        release.rows("evidence_features") + release.rows("quarantined_links")
        == link_count
    )
