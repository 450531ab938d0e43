"""End-to-end tests for the crawl and deduplication jobs, from input files to published releases."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from proofmill.cli import main
from proofmill.errors import DataQualityError
from proofmill.operators.crawl.captures import RANGE_KEY, select_captures
from proofmill.plans import crawl, dedup_update, web_dedup
from proofmill.sources.files import write_table
from proofmill.sources.releases import current_release
from proofmill.sources.tables import CRAWL_CAPTURES, WEB_DOCUMENTS
from tests.models import crawl as model
from tests.models.dedup import web_dedup_release
from tests.support import builders as build
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows


@pytest.fixture
def mirrored(spark, tmp_path):
    """Write six unique documents, plus six that each have an older exact duplicate and an even older near-duplicate."""
    rows = [
        dict(doc_id=f"single-{n}", body=" ".join(build.words(f"single{n}", 60)))
        for n in range(6)
    ]
    for topic in range(6):
        text = " ".join(build.words(f"topic{topic}", 60))
        for name, body, day in (
            ("original", text, 3),
            ("mirror", text, 2),
            ("revision", text + "x", 1),
        ):
            rows.append(
                dict(
                    doc_id=f"{topic}-{name}",
                    body=body,
                    domain=name,
                    crawled_at=date(2025, 1, day),
                )
            )
    return build.write_parquet(tmp_path, WEB_DOCUMENTS, rows)


def make_snapshot_expectations(path, **more):
    content = Path(path).read_bytes()
    return (
        dict(
            snapshot_sha256=build.sha256(content),
            snapshot_bytes=len(content),
            block_rows=24,
        )
        | more
    )


@pytest.fixture
def small_crawl(spark, tmp_path):
    """Create a capture index and archive directory with two pages that share a footer and one with no text blocks."""
    footer, body_a, body_b = (
        f"<p>{' '.join(build.words(topic, 20))}".encode()
        for topic in ("footer", "one", "two")
    )
    pages = {
        "http://www.A.test/": body_a + footer,
        "http://b.test/": body_b + footer,
        "http://c.test/": b"<p>short",
    }
    captures, archive = build.crawl(
        (url, build.make_warc_record(url, body)) for url, body in pages.items()
    )
    (path := tmp_path / "archives" / build.ARCHIVE_PATH).parent.mkdir(parents=True)
    path.write_bytes(archive)
    return captures, str(tmp_path / "archives")


def test_deduplicates_pinned_snapshot_and_writes_audit_tables(spark, mirrored, output):
    expected = dict(
        document_rows=24,
        possible_pair_rows=276,
        candidate_pair_rows=18,
        candidate_reduction_ratio=0.9348,
    )
    expected |= dict(
        exact_duplicate_pair_rows=6,
        near_duplicate_pair_rows=12,
        band_membership_rows=192,
        cluster_count=12,
    )
    web_dedup.run(
        spark,
        mirrored,
        output,
        snapshot=make_snapshot_expectations(mirrored, expected_results=expected),
    )

    release = current_release(spark, output)
    cluster_ids = collect_by_key(
        release.table("deduped_documents").filter("cluster_size = 3"),
        "representative_doc_id",
        "cluster_id",
    )
    assert cluster_ids == {
        f"{topic}-original": f"cluster-{topic}-mirror" for topic in range(6)
    }
    row_counts = dict(
        source_blocks=24,
        fingerprints=24,
        scored_pairs=18,
        deduped_documents=12,
        duplicate_pairs=18,
        clusters=24,
    )
    row_counts |= dict(
        cluster_inspection=6,
        source_records=0,
        domain_summary=4,
        duplicate_summary=1,
        candidate_summary=1,
    )
    assert {name: release.rows(name) for name in row_counts} == row_counts
    assert (
        release.table("collision_buckets").filter("size(member_doc_ids) > 1").count()
        == 48
    )
    assert (
        release.manifest["redistribution"],
        release.manifest["counts"]["recall_at_threshold"],
    ) == (
        "user_managed",
        0.378122,
    )


def test_release_lists_all_pairs_of_large_duplicate_group(spark, output):
    duplicates_df = build.create_df(
        spark,
        WEB_DOCUMENTS,
        [dict(doc_id=f"d{n}", body="the same words") for n in range(501)],
    )
    release = web_dedup.run(
        spark, duplicates_df, output, web_dedup.DedupOptions(max_pair_slots=8 * 125_250)
    )
    assert [
        release.rows(name) for name in ("scored_pairs", "duplicate_pairs", "set_pairs")
    ] == [125_250, 125_250, 1]
    assert release.manifest["tables"]["cluster_inspection"]["key"] == [
        "cluster_id",
        "page",
    ]


def test_pair_count_mismatch_with_summary_blocks_publishing(
    spark, mirrored, output, monkeypatch
):
    original_document_pairs = web_dedup.document_pairs
    monkeypatch.setattr(
        web_dedup,
        "document_pairs",
        lambda *args: original_document_pairs(*args).limit(17),
    )
    with pytest.raises(DataQualityError, match="duplicate_pair_rows is 18, not 17"):
        web_dedup.run(spark, mirrored, output)
    assert current_release(spark, output) is None


def test_updates_merge_clusters_and_rejected_updates_keep_current_release(
    spark, tmp_path, output
):
    def make_snapshot(*spans):
        rows = [
            dict(
                doc_id=name,
                body=" ".join(build.words("text", 999)[start : start + 300]),
                crawled_at=date(2025, 1, day),
            )
            for name, start, day in spans
        ]
        return build.create_df(spark, WEB_DOCUMENTS, rows)

    options = web_dedup.DedupOptions(clusters_only=True)
    initial_release = web_dedup.run(
        spark,
        make_snapshot(("a", 0, 1), ("a2", 0, 2), ("b", 80, 3), ("c", 600, 1)),
        output,
        options,
    )
    linking_docs = [(f"step{start}", start, 1) for start in range(4, 80, 4)]
    updated_release = dedup_update.run(
        spark, initial_release, make_snapshot(*linking_docs, ("c", 600, 1)), output
    )
    expected_changes = dict(
        a="already_removed", a2="superseded", b="retained", c="retained"
    )
    assert collect_by_key(
        updated_release.table("changes"), "doc_id", "change"
    ) == expected_changes | {name: "duplicate" for name, *_ in linking_docs}

    for name, row in (("reused", ("c", 0, 1)), ("newer", ("d", 600, 9))):
        write_table(make_snapshot(row), f"{tmp_path}/{name}.parquet")
    invalid_updates = [
        ["reused"],
        ["newer", "--shingle-size", "4"],
        ["newer", "--max-pair-slots", "7"],
    ]
    for name, *flags in invalid_updates:
        assert (
            main(["dedup-update", output, f"{tmp_path}/{name}.parquet", output, *flags])
            == 1
        )
    assert str(current_release(spark, output).folder) == str(updated_release.folder)
    assert (
        main(
            [
                "dedup-update",
                output,
                f"{tmp_path}/newer.parquet",
                output,
                "--max-pair-slots",
                "8",
            ]
        )
        == 0
    )
    cluster_sizes = collect_by_key(
        current_release(spark, output).table("deduped_documents"),
        "representative_doc_id",
        "cluster_size",
    )
    assert cluster_sizes == dict(b=22, d=2)


def test_clusters_only_mode_keeps_same_documents_regardless_of_pair_budget(
    spark, awkward, output
):
    assert (
        main(
            [
                "web-dedup",
                WEB_DOCUMENTS.path(awkward),
                output,
                "--clusters-only",
                "--max-pair-slots",
                "0",
            ]
        )
        == 0
    )
    deduped_df = (
        current_release(spark, output).table("deduped_documents").drop("block_chars")
    )
    assert_same_rows(collect_rows(deduped_df), web_dedup_release(awkward))


@pytest.mark.parametrize(
    "change",
    [
        dict(snapshot_sha256="0" * 64),
        dict(snapshot_bytes=1),
        dict(block_rows=23),
        dict(expected_results={"cluster_count": 13}),
    ],
)
def test_pin_mismatch_fails_before_writing(spark, mirrored, output, change):
    with pytest.raises(DataQualityError, match="differs from its pins"):
        web_dedup.run(
            spark,
            mirrored,
            output,
            snapshot=make_snapshot_expectations(mirrored, **change),
        )
    assert not Path(output).exists()


@pytest.mark.parametrize("clusters_only", [False, True])
def test_reads_each_text_once_for_fingerprinting_and_once_for_writing(
    spark, output, clusters_only
):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(body):
        read_count.add(1)
        return body

    rows = [
        dict(doc_id=f"d{index}", body=f"text number {index % 4}") for index in range(6)
    ]
    documents_df = build.create_df(spark, WEB_DOCUMENTS, rows).withColumn(
        "body", udf(count_read, "string")("body")
    )
    web_dedup.run(
        spark, documents_df, output, web_dedup.DedupOptions(clusters_only=clusters_only)
    )
    assert read_count.value == 2 * len(rows)


@pytest.mark.parametrize(
    "ids, titles, problem",
    [
        ("abcd", "tttt", "needs 48 slots"),
        ("aa", "tu", "differing rows"),
        ([None], "t", "doc_id is null"),
    ],
)
def test_invalid_ids_or_exceeded_pair_budget_fail_before_writing(
    spark, output, capsys, ids, titles, problem
):
    rows = [
        dict(doc_id=doc_id, title=title, body="the same words")
        for doc_id, title in zip(ids, titles)
    ]
    write_table(build.create_df(spark, WEB_DOCUMENTS, rows), f"{output}.csv")
    assert main(["web-dedup", f"{output}.csv", output, "--max-pair-slots", "10"]) == 1
    assert problem in capsys.readouterr().err and not Path(output).exists()


def test_chunked_ranking_selects_same_captures(spark, awkward):
    selected_df = select_captures(
        CRAWL_CAPTURES.load(spark, awkward), ranges_per_sort=1
    )
    assert_same_rows(
        collect_rows(selected_df.select("target_url", "capture_rank", *RANGE_KEY)),
        model.select_captures(awkward),
    )


def test_block_snapshot_is_reproducible_from_manifest_and_pins_downstream_job(
    spark, small_crawl, tmp_path, output
):
    captures, archive_dir = small_crawl
    faults = dict(
        moved=dict(status=301),
        lost=dict(warc_filename=build.ARCHIVE_PATH + "x"),
        cut=dict(warc_offset=2**62),
    )
    faults["escaping"] = dict(
        warc_filename=build.ARCHIVE_PATH.replace("one", "../CC-MAIN-TEST/one")
    )
    captures += [
        captures[0] | dict(target_url=f"http://{name}.test/") | fault
        for name, fault in faults.items()
    ]
    assert (
        main(
            [
                "crawl-snapshot",
                build.write_parquet(tmp_path, CRAWL_CAPTURES, captures),
                archive_dir,
                output,
            ]
        )
        == 0
    )

    initial_release = current_release(spark, output)
    assert sorted(
        row["domain"] for row in collect_rows(initial_release.table("blocks"))
    ) == ["a.test", "a.test", "b.test", "b.test"]
    problems = sorted(
        row["problem"] for row in collect_rows(initial_release.table("failed_ranges"))
    )
    assert problems == ["missing_file", "missing_file", "no_blocks", "short_range"]
    assert collect_by_key(
        initial_release.table("rejected_captures"), "target_url", "violations"
    ) == {"http://moved.test/": ["not_html_200"]}
    assert collect_by_key(
        initial_release.table("capture_shortfalls"), "target_url", "shortfall"
    ) == {"http://moved.test/": 1}

    rebuilt_release = crawl.snapshot_blocks(
        spark,
        initial_release.path("record_manifest"),
        archive_dir,
        output,
        reuse_manifest=True,
    )
    assert_same_rows(
        collect_rows(rebuilt_release.table("blocks")),
        collect_rows(initial_release.table("blocks")),
    )
    metadata = json.loads(
        Path(str(rebuilt_release.folder), "manifest.json").read_text()
    )
    dedup_release = web_dedup.run(
        spark, rebuilt_release.path("blocks"), f"{output}-dedup", snapshot=metadata
    )
    assert (
        dedup_release.rows("deduped_documents"),
        dedup_release.manifest["redistribution"],
    ) == (3, web_dedup.THIRD_PARTY_POLICY)


def test_deduplicates_crawl_directly_from_archive_directory(
    spark, small_crawl, tmp_path, output
):
    captures, archive_dir = small_crawl
    assert (
        main(
            [
                "crawl-dedup",
                build.write_parquet(tmp_path, CRAWL_CAPTURES, captures[:2]),
                archive_dir,
                output,
                "--strict",
            ]
        )
        == 0
    )
    release = current_release(spark, output)
    assert sorted(
        row["cluster_size"] for row in collect_rows(release.table("deduped_documents"))
    ) == [1, 1, 2]
    assert (
        release.manifest["crawl_ids"] == ["CC-MAIN-TEST"]
        and release.manifest["third_party_crawled_content"]
    )


@pytest.mark.parametrize(
    "job, page, change, problem",
    [
        (crawl.snapshot_blocks, 0, dict(mime="application/pdf"), "rejected captures"),
        (crawl.snapshot_blocks, 0, dict(wanted_captures=2), "capture shortfalls"),
        (crawl.snapshot_blocks, 2, {}, "no_blocks"),
        (crawl.deduplicate_crawl, 0, dict(digest="other"), "digest_mismatch"),
    ],
)
def test_strict_mode_fails_instead_of_quarantining(
    spark, small_crawl, output, job, page, change, problem
):
    captures, archive_dir = small_crawl
    with pytest.raises(DataQualityError, match=problem):
        job(
            spark,
            build.create_df(spark, CRAWL_CAPTURES, [captures[page] | change]),
            archive_dir,
            output,
            crawl.CrawlOptions(strict=True),
        )
    assert not Path(output).exists()
