"""Label connected components within bounded chunks of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def _label_components(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch.column(side) for side in (0, 1) for batch in edges]
    ).dictionary_encode()
    source, target = endpoints.indices.to_numpy().reshape(2, -1)
    parent = np.arange(len(endpoints.dictionary))
    while source.size:
        np.minimum.at(parent, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_cross_component = parent[source] != parent[target]
        source = parent[source[is_cross_component]]
        target = parent[target[is_cross_component]]
    return pa.record_batch(
        {"vertex": endpoints.dictionary, "component": endpoints.dictionary.take(parent)}
    )


def label_components(
    batches: Iterator[pa.RecordBatch], run_edges: int
) -> Iterator[pa.RecordBatch]:
    """Convert (source, target) edges to (vertex, component) rows.

    Edges are buffered until their count exceeds `run_edges`, and each such chunk is labeled independently.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > run_edges:
            yield _label_components(buffer)
            buffer = []
    if buffer:
        yield _label_components(buffer)
