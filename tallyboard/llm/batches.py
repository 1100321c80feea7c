"""Size-bounded batching of columns for NumPy processing, and array helpers shared by the operators."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyboard.schemas import quoted

TARGET_BATCH_SIZE = 4 << 20


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or spaces."""
    return F.col(quoted(name))


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices of similar total size. A slice exceeds ``limit`` by at most its last item."""
    start_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    total_size = int(sizes.sum())
    num_slices = max(1, -(-total_size // limit))
    bounds = np.unique(
        np.append(
            np.searchsorted(
                start_offsets, np.arange(num_slices) * total_size // num_slices
            ),
            len(sizes),
        )
    )
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def value_sizes(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def with_batch_computed_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``batch_fn`` to batches of ``input_col``, without a shuffle.

    Only ``input_col`` is sent to Python workers. Output columns replace same-named input columns (case-insensitive).
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batch(values: pa.Array) -> pa.StructArray:
        arrays = [
            pa.array(result, field.type)
            for result, field in zip(batch_fn(values), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(output_schema)
    def compute_columns(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_batch(values[batch_slice])
                for batch_slice in split_by_size(value_sizes(values), TARGET_BATCH_SIZE)
            ]
        )

    output_names = {name.lower() for name in output_schema.names}
    cols_to_drop = [
        df[quoted(name)] for name in df.columns if name.lower() in output_names
    ]
    # Wrap the UDF in a generator so it is evaluated once, however many fields downstream filters and projections use.
    return df.select("*", F.inline(F.array(compute_columns(input_col)))).drop(
        *cols_to_drop
    )
