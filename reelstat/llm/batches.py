"""Run a Python function over one column of a DataFrame, an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

#: Rows of a batch that are worked on together; what a function makes of them is held beside the batch.
ROWS_AT_ONCE = 2000


def add_columns(
    df: DataFrame,
    source: str,
    results: dict[str, DataType],
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
) -> DataFrame:
    """``df`` with the columns ``results``, computed from the column ``source``.

    ``make`` runs once per task and returns the function that maps a batch of
    ``source`` to one array per result column.  A column of ``df`` that has the
    name of a result is replaced, as ``withColumn`` does.  Nothing but the
    current batch is held.
    """
    kept = [field for field in df.schema.fields if field.name not in results]
    schema = StructType([*kept, *(StructField(name, kind) for name, kind in results.items())])
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for whole in batches:
            batch = columns = None
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                columns = [batch.column(name) for name in names] + compute(batch.column(source))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
            # Python workers outlive their tasks, and would keep what the batch took.
            del whole, batch, columns
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
