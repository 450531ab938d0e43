"""Pack documents into training sequences using bounded-space online best-fit bin packing.

`chunk_documents` tokenises and splits documents, `pack_chunks` assigns each chunk a sequence and offset, and
`assemble_sequences` concatenates the token ids. See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is
Better than First" (2001).
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from proofmill.llm.batches import (
    sizes_to_offsets,
    enumerate_runs,
    map_slices,
    pack_binary,
    release_memory,
    broadcast_model,
    sanitize_text,
)
from proofmill.llm.vocabulary import ENCODING_SLICE_BYTES
from proofmill.scratch import materialize_with_metric

SEQUENCE_TOKENS = 4096
OPEN_BINS = 256
LOOKAHEAD = 256
STREAM_SEQUENCES = 4096


class OpenBins:
    """Tracks at most `limit` open bins. Bit f of the bitset is set if some open bin has exactly f tokens free."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._with_free: dict[int, list[int]] = defaultdict(list)
        self.open = self.used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fit bin, or a new bin if none fits. Return the bin id and the item's offset."""
        if self._bitset >> length:
            bin_id, free = self._take_tightest(length)
        else:
            if self.open == self._limit and length < self._capacity:
                self._take_tightest(0)
            bin_id, free = self.used, self._capacity
            self.used += 1
        if remaining := free - length:
            self._with_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self.open += 1
        return bin_id, self._capacity - free

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self._bitset >> length
        free = length + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._with_free[free].pop()
        if not self._with_free[free]:
            self._bitset ^= 1 << free
        self.open -= 1
        return bin_id, free


def chunk_documents(
    docs_df: DataFrame, tokenizer, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise `text`, append `eos_id`, and split only documents longer than `capacity` into chunks of that size.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and
    `token_ids` (little-endian 32-bit integers). `tokenizer` is a `WordTokenizer` or a `ByteBpe`. Null or empty text
    yields only the EOS token. Every row is chunked, even with a null or duplicate id; empty input gives empty output.
    A very long text needs task memory for its bytes and token ids, plus about 50 MB of working memory. Other columns
    are ignored.
    """
    tokenizer_bc = broadcast_model(docs_df.sparkSession, tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = tokenizer_bc.value.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], eos_id).astype("<u4")
        sizes = np.diff(offsets) + 1
        row, chunk_index = enumerate_runs(-(-sizes // capacity))
        lengths = np.minimum(sizes[row] - chunk_index * capacity, capacity)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "piece": chunk_index.astype(np.int32),
                "start": chunk_index * capacity,
                "length": lengths,
                "token_ids": pack_binary(token_ids, sizes_to_offsets(lengths)),
            }
        )

    id_type = docs_df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, token_ids binary"
    return map_slices(
        docs_df.select("doc_id", sanitize_text("text").alias("text")),
        chunk_batch,
        schema,
        limit=ENCODING_SLICE_BYTES,
    )


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_BINS,
    stream_sequences: int = STREAM_SEQUENCES,
    lookahead: int = LOOKAHEAD,
) -> DataFrame:
    """Assign each row a `sequence_id` and a contiguous `offset`. A `length` outside 1..`capacity` fails the job.

    Rows are partitioned evenly, regardless of content, into streams of about `stream_sequences` sequences. One task
    packs each stream in input order with at most `open_bins` open bins. It packs `lookahead` rows at a time, longest
    first; a lookahead of 1 packs rows in arrival order. Duplicate rows are packed separately, and empty input gives
    empty output. Existing `sequence_id` and `offset` columns are replaced; other columns are preserved.
    """
    is_valid = F.col("length").between(1, capacity)
    materialized_df, total_tokens = materialize_with_metric(
        chunks_df.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.when(is_valid, F.col("length"))
            .otherwise(F.raise_error(f"a length is not in 1..{capacity}"))
            .alias("size"),
            F.monotonically_increasing_id().alias("serial"),
        ),
        "pieces",
        "sum(size)",
    )
    num_streams = max(1, math.ceil(total_tokens / (capacity * stream_sequences)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        for batch in batches:
            sizes = batch["size"].to_numpy()
            order = np.lexsort((-sizes, np.arange(len(sizes)) // lookahead))
            assignments = np.array(
                [*map(bins.place, sizes[order].tolist())], np.int64
            ).reshape(-1, 2)
            bin_ids, offsets = assignments[np.argsort(order)].T
            sequence_ids = bin_ids * num_streams + batch["stream"].to_numpy()
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )
        release_memory()

    partitioned_df = materialized_df.withColumn(
        "stream", F.pmod(F.hash("serial"), F.lit(num_streams))
    ).repartitionById(num_streams, "stream")
    new_fields = [StructField(name, LongType()) for name in ("sequence_id", "offset")]
    packed_df = partitioned_df.sortWithinPartitions("serial").mapInArrow(
        pack_partition, StructType([materialized_df.schema["row"], *new_fields])
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, concatenated `token_ids`, and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
