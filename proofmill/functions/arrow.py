"""The bridge to the Python kernels."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_EXPANDING_SLICE_ROWS = 32


def _get_slice_offsets(batch: pa.Array, inflates: bool, slice_bytes: int) -> list[int]:
    if slice_bytes:
        sizes = pc.binary_length(batch).fill_null(0).to_numpy()
        lots = (np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes
        return [*np.flatnonzero(np.diff(lots, prepend=-1)).tolist(), len(batch)]
    return [
        *range(
            0, len(batch), _EXPANDING_SLICE_ROWS if inflates else max(len(batch), 1)
        ),
        len(batch),
    ]


def kernel_column(
    kernel: Callable[..., pa.Array],
    returns: str | pa.DataType,
    argument: str,
    inflates: bool = False,
    deferrable: bool = False,
    slice_bytes: int = 0,
    **options,
) -> Column:
    """Apply `kernel(batch, **options)` to an expression, one Arrow batch at a time.

    Spark bounds a batch's input only. A kernel that `inflates` it, say from names to the files'
    bytes, therefore gets a few rows at a time. One whose working memory is many times its texts gets
    about `slice_bytes` of them at a time, and always whole texts.

    Kernels are declared non-deterministic only so that Spark does not run them a second time for a
    filter on their result. A `deferrable` one is not, so that later filters on other columns spare it rows.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in pairwise(
                _get_slice_offsets(batch, inflates, slice_bytes)
            ):
                yield kernel(batch[start:end], **options)

    apply.__name__ = kernel.__name__
    result_type = returns if isinstance(returns, str) else from_arrow_type(returns)
    function = F.arrow_udf(apply, result_type)
    return (function if deferrable else function.asNondeterministic())(F.expr(argument))
