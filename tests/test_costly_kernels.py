"""Test that kernels with a high compute cost per input byte get balanced, size-bounded partitions and batches."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from proofmill.kernels import shingles
from proofmill.operators import distribution, photos
from proofmill.operators.dedup import fingerprints
from proofmill.operators.dedup.settings import DedupSettings
from proofmill.operators.evidence_graph import evidence, files
from proofmill.operators.inference import REPORT_TASK
from proofmill.sources.tables import MODEL_RESPONSES, STORED_OBJECTS, WEB_DOCUMENTS
from tests.support.builders import (
    create_arrow_table,
    create_df,
    png,
    stored,
    make_texture,
    words,
)


def task_naming_decoder(content, upright):
    raise ValueError(str(TaskContext.get().partitionId()))


@pytest.fixture
def lopsided_store(spark, tmp_path):
    """Create a skewed store with more Parquet files than cores and all photos in a single file."""
    parts = [
        {f"{n}.jpg": png(make_texture(n, 9, 9)) for n in range(80)},
        *({f"{n}.txt": b"text"} for n in range(8)),
    ]
    for index, part in enumerate(parts):
        pq.write_table(
            create_arrow_table(STORED_OBJECTS, stored("claim-files", part)),
            tmp_path / f"{index}.parquet",
        )
    return spark.read.parquet(str(tmp_path))


def listing(store_df):
    media_type_expr = (
        f"if({files.NAMED_AS_PHOTO}, 'image/jpeg', 'text/plain') AS media_type"
    )
    return store_df.selectExpr(
        "bucket", "object_key", media_type_expr, "string(NULL) AS annotation_key"
    )


def max_photos_per_task(df):
    partition_counts = (
        df.rdd.map(lambda row: row.object_key.endswith(".jpg"))
        .glom()
        .map(sum)
        .collect()
    )
    assert sum(partition_counts) == 80
    return max(partition_counts)


def test_near_duplicates_are_batched_together_to_reuse_shingle_hashes(
    spark, monkeypatch
):
    def count_duplicate_groups(texts, **settings):
        group_count = len({text.split()[0] for text in texts.to_pylist()})
        return pa.array([dict(signature=[group_count], lsh_bands=[""])] * len(texts))

    monkeypatch.setattr(shingles, "portable_fingerprints", count_duplicate_groups)
    rows = [
        dict(doc_id=f"d{n}", body=" ".join([*words(f"family{n % 20}", 200), f"own{n}"]))
        for n in range(400)
    ]
    results = fingerprints.portable_fingerprints(
        create_df(spark, WEB_DOCUMENTS, rows)
    ).collect()
    assert len(results) == 400 and max(row.signature[0] for row in results) <= 10


def test_long_texts_are_sketched_in_bounded_batches_without_truncation(
    spark, monkeypatch
):
    def report_batch_size(texts, sketch_fn=shingles.sketch_texts, **settings):
        sketches = sketch_fn(texts, **settings)
        batch_sizes = pa.array([[sum(map(len, texts.to_pylist()))]] * len(texts))
        return pa.StructArray.from_arrays(
            [*sketches.flatten()[:3], batch_sizes, sketches.field(4)],
            sketches.type.names,
        )

    monkeypatch.setattr(shingles, "sketch_texts", report_batch_size)
    texts_df = spark.range(0, 12, 1, 1).selectExpr(
        "0 AS doc_id", "repeat(concat(repeat('w', 99), ' '), 10000) AS body"
    )
    results = fingerprints.sketch_documents(texts_df, DedupSettings()).collect()
    assert [row.token_count for row in results] == [10_000] * 12 and max(
        row.bands[0] for row in results
    ) <= 5_000_000


def test_photo_usability_rebalances_skewed_input(lopsided_store):
    assert max_photos_per_task(photos.photo_usability(lopsided_store)) < 40


def test_measure_store_rebalances_skewed_input(lopsided_store):
    metrics_df = files.measure_store(
        lopsided_store, listing(lopsided_store), photos.photo_metrics
    )
    assert max_photos_per_task(metrics_df) < 40


def test_photos_from_one_file_are_decoded_by_all_cores(spark, lopsided_store):
    metrics_df = photos.photo_metrics(
        lopsided_store.filter(files.NAMED_AS_PHOTO), task_naming_decoder
    )
    assert (
        len({row.decode_error for row in metrics_df.collect()})
        == spark.sparkContext.defaultParallelism
    )


def test_decode_task_count_scales_with_store_size(lopsided_store, monkeypatch):
    monkeypatch.setattr(
        distribution,
        "_COSTLY_TASK_BYTES",
        distribution.estimate_scan_bytes(lopsided_store) / 12,
    )
    assert max_photos_per_task(photos.photo_hashes(lopsided_store)) < 16


@pytest.fixture
def inventory(spark, tmp_path, configure):
    """Create a synthetic claim file inventory with more part files than cores, and force shuffle joins."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.range(0, 240, 1, 8).selectExpr(
        *(
            f"string(id) AS {name}"
            for name in ("file_id", "claim_id", "sha256", "annotation_key")
        ),
        "'document' AS kind",
        "true AS file_exists",
        "true AS decode_ok",
    ).write.parquet(path := str(tmp_path / "inventory"))
    return spark.read.parquet(path)


def parsed_forms(inventory):
    store_df = inventory.selectExpr(
        "annotation_key AS object_key", """'{"form": [{"text": "a"}]}' AS annotation"""
    )
    return evidence.document_spans(
        evidence.load_annotated_documents(inventory, store_df)
    ).filter("field_value = 'a'")


def parsed_replies(inventory):
    exprs = dict(
        task=f"'{REPORT_TASK}'",
        subject_id="claim_id",
        file_id="file_id",
        input_sha256="sha256",
    )
    exprs["raw_response"] = """'{"confidence": 0.5}'"""
    columns = (
        f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in MODEL_RESPONSES.columns.items()
    )
    return evidence.photo_model_runs(inventory, inventory.selectExpr(*columns)).filter(
        "confidence = 0.5"
    )


@pytest.mark.parametrize("parsed", [parsed_forms, parsed_replies])
def test_json_parse_task_count_scales_with_joined_input_size(
    inventory, monkeypatch, parsed
):
    def max_rows_per_task():
        partition_counts = parsed(inventory).rdd.glom().map(len).collect()
        assert sum(partition_counts) == 240
        return max(partition_counts)

    assert max_rows_per_task() < 90
    monkeypatch.setattr(
        distribution,
        "_COSTLY_TASK_BYTES",
        distribution.estimate_scan_bytes(inventory) / 8,
    )
    assert max_rows_per_task() < 30
