"""Map-only column functions over whole texts: rows stay where they are and nothing is shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from spanlake.llm import words

TEXT_BYTES = 4 << 20


def with_computed(
    df: DataFrame,
    inputs: Sequence[str],
    make: Callable[[], Callable[..., list[pa.Array]]],
    added: str,
    carry: Sequence[str] | None = None,
    limit: int = TEXT_BYTES,
) -> DataFrame:
    """``df`` with the columns of the DDL schema ``added``, computed from the columns ``inputs``.

    ``make`` runs once per task and returns the function from Arrow arrays to Arrow arrays.  Batches are
    cut so that the first input column holds at most ``limit`` bytes or one longer text.  ``carry`` names
    the columns to keep, all by default; a computed column replaces a carried one of the same name.
    """
    fresh = _parse_datatype_string(added)
    carry = [c for c in (df.columns if carry is None else carry) if c not in fresh.names]
    kept = [StructField(f"c{i}", df.schema[c].dataType) for i, c in enumerate(carry)]
    schema = StructType(kept + [StructField(f"n{i}", f.dataType) for i, f in enumerate(fresh.fields)])
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in words.batch_slices(batches, "i0", limit):
            arrays = compute(*(batch[f"i{k}"] for k in range(len(inputs))))
            yield pa.RecordBatch.from_arrays([batch[f"c{k}"] for k in range(width)] + arrays, names=schema.names)

    source = df.select(
        *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carry)),
        *(F.col(f"`{c}`").alias(f"i{i}") for i, c in enumerate(inputs)),
    )
    return source.mapInArrow(run, schema).toDF(*carry, *fresh.names)


def lists(counts, values: pa.Array) -> pa.Array:
    """A list column from the number of values in each row and all values in a row."""
    offsets = [0]
    for count in counts:
        offsets.append(offsets[-1] + int(count))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
