"""Apply vectorized functions to a text column in size-bounded slices, and broadcast models."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.functions.columns import ColumnOrName, to_column
from riskloom.llm.arrays import run_offsets, run_starts

Texts = Sequence[str | None]

# Small enough that a slice's working arrays stay in the CPU cache.
SLICE_BYTES = 256 * 1024
# Added to each row's size to cap the number of rows per slice when texts are short.
_ROW_OVERHEAD_BYTES = 64


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace invalid UTF-8 bytes in ``text`` with U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(to_column(text).cast("string"))


def iter_text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """Yield consecutive slices of whole texts, each about ``SLICE_BYTES`` plus its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    starts = run_starts(run_offsets(sizes)[:-1] // SLICE_BYTES)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end].to_pylist()


def map_texts(
    text: ColumnOrName, func: Callable[[Texts], Sequence | pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF.

    ``func`` must return one value of ``result_type`` per input text.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(text_slice), arrow_type)
            for text_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so Catalyst doesn't re-evaluate it in each pushed-down filter.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()(
        sanitize_utf8(text)
    )


class _PickleByValue:
    """Wrapper that serializes with cloudpickle and unpickles as ``value``.

    Spark's own broadcast serialization would pickle the value's classes by reference.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
