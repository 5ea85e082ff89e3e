"""Process Arrow batches of text in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the text; small slices keep them cache-friendly.
_SLICE_BYTES = 1 << 18
_SLICE_ROWS = 128


def slice_batch(texts: pa.Array) -> Iterator[slice]:
    """Yield slices bounded by row count and bytes. An oversized text gets its own slice, intact."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(
            end_offsets,
            (end_offsets[start - 1] if start else 0) + _SLICE_BYTES,
            "right",
        )
        stop = min(max(int(max_stop), start + 1), start + _SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``output_ddl``, computed by ``func`` for each slice."""
    passthrough_schema = df.drop("text").schema
    schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(output_ddl).fields
    )
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch["text"]):
                columns = [
                    *(batch[name][chunk] for name in passthrough_cols),
                    *func(batch["text"][chunk]),
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)
