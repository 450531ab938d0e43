"""Test that large corpora shuffle only documents with duplicates, without changing the results."""

from datetime import date

import pytest

from proofmill.operators import sieve
from proofmill.operators.dedup import clusters, exhaustive, growth
from proofmill.operators.dedup.corpus import Corpus
from proofmill.operators.dedup.fingerprints import sketch_documents
from proofmill.operators.dedup.index import DOCUMENTS, SETS, IngestBatch
from proofmill.operators.dedup.matches import verdicts
from proofmill.plans import similarity_index, web_dedup
from proofmill.queries import dedup
from proofmill.sources.filesystem import SharedPath
from proofmill.sources.segments import SegmentedTable
from proofmill.sources.tables import WEB_DOCUMENTS
from tests.models import dedup as model
from tests.support.builders import create_df, words, write_parquet
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from tests.support.plans import count_shuffled_rows


def document(doc_id, tokens, day=1):
    return dict(
        doc_id=doc_id, body=" ".join(tokens), domain="a", crawled_at=date(2025, 1, day)
    )


LONG_TEXT_WORDS = words("story", 400)
ROWS = [document(f"own{n}", words(f"own{n}", 20), 1 + n % 2) for n in range(200)]
ROWS += [
    document("a", LONG_TEXT_WORDS),
    document("copy", LONG_TEXT_WORDS, 2),
    document("near", LONG_TEXT_WORDS[1:], 2),
    document("blank", []),
]
SHUFFLED_ROW_LIMIT = 20


def create_df_for_day(spark, day):
    return create_df(
        spark, WEB_DOCUMENTS, [row for row in ROWS if row["crawled_at"].day == day]
    )


@pytest.fixture(autouse=True)
def treated_as_large(monkeypatch, configure):
    monkeypatch.setattr(sieve, "SIFTED_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def corpus(spark):
    return Corpus(create_df(spark, WEB_DOCUMENTS, ROWS + ROWS[-5:]), signatures=True)


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index"))
    similarity_index.ingest(spark, index_dir, create_df_for_day(spark, 1), buckets=3)
    return similarity_index.load_current_index(spark, index_dir)


@pytest.fixture
def sets_shuffled_to_write(index, monkeypatch):
    shuffle_counts = []
    original_write = SegmentedTable.write

    def write_spy(segmented_table, df, segment):
        if segmented_table.table is SETS:
            repartitioned_df = df.repartition(
                segmented_table.buckets, segmented_table.key
            ).distinct()
            repartitioned_df.collect()
            shuffle_counts.append(count_shuffled_rows(repartitioned_df, "shingles"))
        original_write(segmented_table, df, segment)

    monkeypatch.setattr(SegmentedTable, "write", write_spy)
    return shuffle_counts


def test_release_retains_unique_documents_without_shuffling_their_text(
    spark, tmp_path, corpus, output
):
    path = write_parquet(tmp_path, WEB_DOCUMENTS, ROWS + ROWS[-5:])
    release = web_dedup.run(spark, path, output)
    deduped_df = release.table("deduped_documents")
    blocks_df = release.table("source_blocks")
    assert_same_rows(
        collect_rows(deduped_df.drop("block_chars")),
        model.web_dedup_release(str(tmp_path)),
    )
    assert [
        release.rows(name)
        for name in ("source_blocks", "fingerprints", "duplicate_pairs")
    ] == [204, 204, 3]
    sketches_df = sketch_documents(
        create_df(spark, WEB_DOCUMENTS, ROWS), corpus.settings
    )
    assert collect_by_key(
        release.table("fingerprints"), "doc_id", "signature"
    ) == collect_by_key(sketches_df, "doc_id", "signature")

    membership_df = clusters.with_membership(
        spark.read.parquet(path), blocks_df, corpus.repeats
    )
    assert (
        len(membership_df.collect()) == 204
        and count_shuffled_rows(membership_df, "body") < SHUFFLED_ROW_LIMIT
    )


def test_update_rematerializes_only_colliding_sets(spark, index):
    assert (
        2
        <= growth._Frontier(
            IngestBatch(index, create_df_for_day(spark, 2))
        ).sketches.count()
        < SHUFFLED_ROW_LIMIT
    )


def test_paginated_inspection_is_exact_when_singletons_are_prefiltered(
    spark, tmp_path, corpus
):
    assignments_df = corpus.assignments(corpus.banded_links())
    assert (
        len(assignments_df.collect()) == 204
        and count_shuffled_rows(assignments_df, "doc_id") < 2 * SHUFFLED_ROW_LIMIT
    )
    write_parquet(tmp_path, WEB_DOCUMENTS, ROWS + ROWS[-5:])
    pages_df = dedup.cluster_inspection_pages(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(pages_df), model.cluster_inspection_pages(str(tmp_path))
    )


def test_sets_sharing_multiple_lsh_buckets_are_shuffled_to_only_one(corpus):
    totals_df = corpus.link_totals()
    assert [(row.pairs, row.shingle_jaccard) for row in totals_df.collect()] == [
        (2, 395 / 396)
    ]
    assert count_shuffled_rows(totals_df, "shingles") <= 8


def test_only_shared_shingles_are_shuffled_with_their_sets(corpus):
    shared_df = exhaustive.shared_shingles(corpus._all_sets(), corpus.sketches)
    assert [len(row.ordered) for row in shared_df.collect()] == [395, 395]
    assert (
        count_shuffled_rows(shared_df, "shingles") == 0
        and count_shuffled_rows(shared_df, "shingle") < 4 * 395
    )


def test_lookup_shuffles_only_sets_with_indexed_candidates(spark, index):
    verdicts_df = verdicts(IngestBatch(index, create_df_for_day(spark, 2)))
    matched = {
        row.doc_id: row.verdict
        for row in verdicts_df.collect()
        if row.verdict != "novel"
    }
    assert (
        matched == dict(copy="exact_copy", near="near_copy")
        and count_shuffled_rows(verdicts_df, "shingles") < SHUFFLED_ROW_LIMIT
    )


def test_compaction_does_not_shuffle_sets(spark, index, output, sets_shuffled_to_write):
    compacted_index = index.compacted(spark, SharedPath(spark, output), index.buckets)
    assert (
        sets_shuffled_to_write == [0]
        and compacted_index.stored(SETS).scan(spark).count() == 101
    )


def test_document_removal_does_not_shuffle_remaining_sets(
    spark, index, output, sets_shuffled_to_write
):
    removed_df = index.stored(DOCUMENTS).fetch(spark.sql("SELECT 'a' AS doc_id"))
    updated_index = index.without(removed_df, SharedPath(spark, output))
    assert (
        sets_shuffled_to_write == [0]
        and updated_index.stored(SETS).scan(spark).count() == 100
    )
