"""Running plain Python functions on executors."""

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

# A value can swell to a thousand Python objects, so only this many rows of a batch are objects at a time.
_ROW_BATCH_SIZE = 128


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's code along with the tasks that use it, so executors need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def apply_arrow_udf(
    function: Callable, result_type: DataType, *columns: Column | str
) -> Column:
    """Apply a function to each row's values, which travel to Python and back in Arrow batches.

    A row whose first value is null gives null, and never becomes a Python object. Arrays go back
    a few rows at a time, as a whole batch of them can be a thousand times as large as its input.
    """
    arrow_type = to_arrow_type(result_type)

    def over_slice(*batches: pa.Array) -> pa.Array:
        is_given = batches[0].is_valid().to_numpy(zero_copy_only=False)
        results = pa.array(
            map(function, *(batch.filter(is_given).to_pylist() for batch in batches)),
            arrow_type,
        )
        return results.take(pa.array(is_given.cumsum() - 1, mask=~is_given))

    def by_slices(*batches: pa.Array) -> Iterator[pa.Array]:
        for at in range(0, max(len(batches[0]), 1), _ROW_BATCH_SIZE):
            yield over_slice(*(batch.slice(at, _ROW_BATCH_SIZE) for batch in batches))

    def over_batch(*batches: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(by_slices(*batches)))

    def over_task(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batches in inputs:
            yield from (
                by_slices(*batches)
                if isinstance(batches, tuple)
                else by_slices(batches)
            )

    # A function over a whole task needs a Python worker of its own, which small results are not worth.
    apply = over_task if isinstance(result_type, ArrayType) else over_batch
    apply.__name__ = function.__name__
    return arrow_udf(apply, result_type)(*columns)
