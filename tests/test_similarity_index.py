"""Test the persisted similarity index: per-batch reads and writes, duplicate verdicts and incremental updates."""

import random
import re
from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from proofmill.cli import main
from proofmill.errors import DataQualityError
from proofmill.operators.dedup import matches
from proofmill.operators.dedup.index import BANDS, DOCUMENTS, SETS
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.plans import dedup_update, similarity_index, web_dedup
from proofmill.queries import jobs
from proofmill.sources.releases import current_release
from proofmill.sources.segments import SegmentedTable, count_segments_to_keep
from proofmill.sources.tables import WEB_DOCUMENTS, Table
from tests.models import dedup as model
from tests.support.builders import create_df, words, write_parquet
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows


def document(doc_id, tokens, day=1):
    return dict(doc_id=doc_id, body=" ".join(tokens), crawled_at=date(2025, 1, day))


def snapshot_files(directory):
    return {
        path: path.read_bytes()
        for path in Path(str(directory)).rglob("*")
        if path.is_file()
    }


def test_lookup_prunes_buckets_and_does_not_shuffle_stored_rows(spark, tmp_path):
    segments = [str(tmp_path / "first part"), str(tmp_path / "second")]
    segmented_table = SegmentedTable(
        Table("squares", {"key": "bigint", "square": "bigint"}), "key", 16, segments
    )
    for segment, df in zip(segments, (spark.range(500), spark.range(7, 900))):
        segmented_table.write(df.selectExpr("id AS key", "id * id AS square"), segment)
    keys_df = spark.sql("SELECT explode(array(3L, 7L, 7L, -1L)) AS key")
    key_buckets = {
        row[0] for row in keys_df.selectExpr("pmod(hash(key), 16)").collect()
    }
    pruned_files = [
        path
        for path in tmp_path.rglob("part-*")
        if int(re.search(r"_(\d+)\.", path.name)[1]) not in key_buckets
    ]
    assert len(pruned_files) >= 26
    for path in pruned_files:
        path.write_bytes(b"deliberately corrupted for the test")

    with segmented_table.opened(spark) as df:
        matched_df = segmented_table.matching(df, keys_df)
        assert sorted(map(tuple, matched_df.collect())) == [
            (3, 9, 1),
            (7, 49, 1),
            (7, 49, 2),
        ]
        stored_side_plan, bucketed, _ = (
            matched_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("Bucketed: true")
        )
    assert (
        bucketed
        and "Exchange" not in stored_side_plan
        and "Sort" not in stored_side_plan
    )
    with pytest.raises(DataQualityError, match="no longer exist"):
        SegmentedTable(
            segmented_table.table, "key", 16, [*segments, str(tmp_path / "lost")]
        ).fetch(keys_df)


def test_ingest_is_incremental_atomic_and_idempotent(
    spark, tmp_path, output, monkeypatch
):
    story = words("story", 200)
    other = words("other", 200)
    first_batch_df = create_df(
        spark,
        WEB_DOCUMENTS,
        [document("a", story), document("b", story), document("blank", [])],
    )
    initial_files = snapshot_files(
        similarity_index.ingest(spark, output, first_batch_df, buckets=2).folder
    )
    rows = [
        document("copy", story),
        document("near", story[:-1]),
        document("new", other),
        document("twin", other),
    ]
    second_batch_path = write_parquet(tmp_path, WEB_DOCUMENTS, rows + rows[:1])

    index_before = similarity_index.load_current_index(spark, output)
    assert main(["index-lookup", output, second_batch_path, f"{output}-lookup"]) == 0
    assert main(["index-add", second_batch_path, output, "--shingle-size", "4"]) == 1
    with pytest.raises(DataQualityError, match="other documents under these ids"):
        similarity_index.ingest(
            spark, output, create_df(spark, WEB_DOCUMENTS, [document("a", other)])
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(similarity_index, "verdicts", lambda batch: 1 / 0)
        similarity_index.ingest(spark, output, second_batch_path)
    assert similarity_index.load_current_index(spark, output) == index_before

    second_release = similarity_index.ingest(spark, output, second_batch_path)
    expected = [
        ("copy", "exact_copy", 2, "a", 1),
        ("near", "near_copy", 2, "a", 195 / 196),
    ]
    expected += [(doc_id, "novel", 0, None, None) for doc_id in ("new", "twin")]
    assert (
        sorted(map(tuple, second_release.table("verdicts").drop("delivery").collect()))
        == expected
    )
    segment = second_release.folder / "fingerprints"
    documents_df, sets_df, bands_df = (
        spark.read.parquet(str(segment / table.name))
        for table in (DOCUMENTS, SETS, BANDS)
    )
    assert (
        documents_df.count(),
        sets_df.filter("shingles IS NOT NULL").count(),
        bands_df.count(),
    ) == (4, 2, 16)

    rerun_release = similarity_index.ingest(spark, output, second_batch_path)
    assert (
        rerun_release.manifest["index"] == second_release.manifest["index"]
        and initial_files.items() <= snapshot_files(output).items()
    )
    for release in (rerun_release, current_release(spark, f"{output}-lookup")):
        assert_same_rows(
            collect_rows(release.table("verdicts")),
            collect_rows(second_release.table("verdicts")),
        )


def test_compacting_after_each_batch_bounds_segment_count_and_write_amplification():
    sizes, num_rewritten = [], 0
    for _ in range(1023):
        sizes.append(1)
        if (num_retained := count_segments_to_keep(sizes)) < len(sizes):
            sizes[num_retained:] = [sum(sizes[num_retained:])]
            num_rewritten += sizes[-1]
        assert len(sizes) <= 10
    assert sum(sizes) == 1023 and num_rewritten <= 5 * 1023


def test_compaction_preserves_verdicts_and_retires_merged_segments(
    spark, output, monkeypatch
):
    story = words("story", 200)
    batches = [
        [
            document("a", story),
            document("blank", []),
            *(document(f"own{n}", words(f"own{n}", 30)) for n in range(3)),
        ],
        [document("copy", story, 2)],
        [document("near", story[:-1], 3)],
        [document("late", story[1:], 4)],
    ]
    for rows in batches[:3]:
        similarity_index.ingest(
            spark, output, create_df(spark, WEB_DOCUMENTS, rows), buckets=2
        )
    index_before = similarity_index.load_current_index(spark, output)
    with monkeypatch.context() as patch, pytest.raises(
        DataQualityError, match="but 7 were added"
    ):
        patch.setattr(
            SegmentedTable,
            "scan",
            lambda *args, scan=SegmentedTable.scan: scan(*args).limit(1),
        )
        similarity_index.compact(spark, output)
    assert similarity_index.load_current_index(spark, output) == index_before

    retired_segments = similarity_index.compact(spark, output).manifest[
        "retired_segments"
    ]
    assert retired_segments == list(
        index_before.segments[1:]
    ) and similarity_index.load_current_index(spark, output).sizes == (5, 2)
    assert main(["index-compact", output, "--buckets", "5"]) == 0
    index_after = similarity_index.load_current_index(spark, output)
    assert (index_after.buckets, index_after.sizes, index_after.deliveries) == (
        5,
        (7,),
        3,
    )
    for segment in (
        retired_segments + current_release(spark, output).manifest["retired_segments"]
    ):
        assert (files := snapshot_files(urlsplit(segment).path))
        for path in files:
            path.write_bytes(b"deliberately corrupted for the test")

    all_rows = [row for rows in batches for row in rows]
    verdicts_df = similarity_index.look_up(
        spark, output, create_df(spark, WEB_DOCUMENTS, all_rows)
    )
    assert_same_rows(
        collect_rows(verdicts_df),
        model.find_closest_earlier_duplicates(
            all_rows, lambda row: row["crawled_at"].day
        ),
    )


def test_document_removal_matches_index_built_without_those_documents(
    spark, tmp_path, output
):
    old = words("old", 200)
    story = words("story", 200)
    secret = words("secret", 200)
    batches = [
        [document("old", old)],
        [
            document("a", story, 2),
            document("secret", secret, 2),
            document("blank", [], 2),
            document("again", old, 2),
        ],
        [
            document("b", story, 3),
            document("c", story, 3),
            document("near", story[:-1], 3),
        ],
    ]
    for rows in batches:
        similarity_index.ingest(
            spark, output, create_df(spark, WEB_DOCUMENTS, rows), buckets=2
        )
    index_before = similarity_index.load_current_index(spark, output)
    removed_ids = ["a", "b", "secret", "blank", "again", "near"]
    (tmp_path / "takedown.csv").write_text(
        "\n".join(["doc_id", *removed_ids, "a", "stranger"])
    )
    assert main(["index-withdraw", f"{tmp_path}/takedown.csv", output]) == 0

    release = current_release(spark, output)
    index_after = similarity_index.load_current_index(spark, output)
    assert sorted(map(tuple, release.table("withdrawn").collect())) == [
        ("a", "exact_copy", 1, "c", 1),
        ("again", "exact_copy", 1, "old", 1),
        ("b", "exact_copy", 1, "c", 1),
        ("blank", "empty", 0, None, None),
        ("near", "near_copy", 1, "c", 195 / 196),
        ("secret", "novel", 0, None, None),
    ]
    assert collect_rows(release.table("unknown_ids")) == [dict(doc_id="stranger")]
    assert (index_after.segments[0], index_after.sizes) == (
        index_before.segments[0],
        (1, 1),
    )
    assert release.manifest["retired_segments"] == list(index_before.segments[1:])
    sets_df = (
        index_after.stored(SETS)
        .scan(spark)
        .selectExpr("delivery", "copies", "first_doc_id", "size(shingles)")
    )
    assert sorted(map(tuple, sets_df.collect())) == [
        (1, 1, "old", 196),
        (3, 1, "c", 196),
    ]
    assert index_after.stored(BANDS).scan(spark).count() == 16

    rows = [row for rows in batches for row in rows if row["doc_id"] not in removed_ids]
    rows += [
        document("a", story, 4),
        document("leak", secret, 4),
        document("late", old[1:], 4),
    ]
    verdicts_df = similarity_index.look_up(
        spark, output, create_df(spark, WEB_DOCUMENTS, rows)
    )
    assert_same_rows(
        collect_rows(verdicts_df),
        model.find_closest_earlier_duplicates(rows, lambda row: row["crawled_at"].day),
    )
    assert (
        similarity_index.remove_documents(
            spark, output, f"{tmp_path}/takedown.csv"
        ).rows("unknown_ids")
        == 7
    )
    assert similarity_index.load_current_index(spark, output) == index_after


def test_templated_documents_get_exact_results_with_few_comparisons(
    spark, output, monkeypatch
):
    rng = random.Random(3)
    template = words("template", 120)
    texts = (
        template[rng.randrange(2) :] + words(f"own{n % 550}", rng.choice((1, 1, 1, 30)))
        for n in range(600)
    )
    rows = [document(f"d{n}", text, 1 + n % 7 // 4) for n, text in enumerate(texts)]
    pair_counts = []
    original_similar = matches._similar

    def similar_spy(*args):
        pair_counts.append(original_similar(*args).count())
        return original_similar(*args)

    monkeypatch.setattr(matches, "_similar", similar_spy)
    verdict_rows = []
    for day in (1, 2):
        batch_df = create_df(
            spark, WEB_DOCUMENTS, [row for row in rows if row["crawled_at"].day == day]
        )
        release = similarity_index.ingest(
            spark, output, batch_df, DedupSettings(max_partners=8), buckets=2
        )
        verdict_rows += collect_rows(release.table("verdicts"))
    assert_same_rows(
        verdict_rows,
        model.find_closest_earlier_duplicates(rows, lambda row: row["crawled_at"].day),
    )
    assert sum(pair_counts) * 5 < sum(row["match_count"] for row in verdict_rows)


def test_incremental_update_of_audited_release_matches_full_deduplication(
    spark, output
):
    rng = random.Random(5)
    tokens = words("chain", 900)
    starts = rng.choices(range(0, 800, 4), k=150)
    rows = [
        document(f"d{n}", tokens[start : start + 100 * (n % 30 > 0)], rng.randint(1, 3))
        for n, start in enumerate(starts)
    ]
    base_release = web_dedup.run(
        spark, create_df(spark, WEB_DOCUMENTS, rows[:110]), output
    )
    release = dedup_update.run(
        spark,
        base_release,
        create_df(spark, WEB_DOCUMENTS, rows[100:] + rows[-3:]),
        output,
    )
    expected = model.Deduplication(rows)
    assert_same_rows(collect_rows(release.table("clusters")), expected.clusters())
    deduped_df = release.table("deduped_documents").select(
        "representative_doc_id", "cluster_id", "cluster_size", "body"
    )
    assert_same_rows(collect_rows(deduped_df), expected.kept())
    assert spark.read.parquet(f"{release.folder}/fingerprints/documents").count() == 40


def test_incremental_update_handles_many_identical_documents(spark, tmp_path):
    rows = [
        dict(
            doc_id=f"d{n:05d}",
            body="the same words",
            crawled_at=date(2025, 9 + n % 2, 1),
        )
        for n in range(16_000)
    ]
    write_parquet(tmp_path, WEB_DOCUMENTS, rows)
    change_counts_df = (
        jobs.dedup_release_update(spark, str(tmp_path)).groupBy("change").count()
    )
    assert collect_by_key(change_counts_df, "change", "count") == dict(
        added=1, superseded=1, duplicate=7999, already_removed=7999
    )
