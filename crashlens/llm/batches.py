"""Run vectorized text processing inside Spark tasks, in Arrow batches of a few megabytes."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import crashlens
from crashlens.llm.columns import text_bytes
from crashlens.plans.scratch import create_temp_folder
from crashlens.sources.filesystem import resolve_path

SLICE_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors as a zip file, so they can import it without having it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(crashlens.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    filesystem, path = resolve_path(
        spark, f"{create_temp_folder(spark)}/crashlens-{uuid.uuid4().hex}.zip"
    )
    stream = filesystem.create(path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(path.toString())
    _contexts_with_library.add(spark.sparkContext)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers outlive their tasks, so their pools would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_with_memory_release(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch
        release_memory()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Wrap `mapInArrow` for this library's code. `func` yields columns as Arrow arrays, NumPy arrays or lists.

    Batches are held off-heap in both the JVM and Python, so this sets a batch size limit unless the session has one.
    """
    spark = df.sparkSession
    distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_with_memory_release(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Iterable],
    fields: str,
    carry: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Apply `func` to slices of the UTF-8 texts. Returns the passthrough columns in `carry`, followed by `fields`."""
    projected = df.select(*carry, text_bytes(text))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for *passthrough_cols, texts in iter_text_slices(batches):
            yield *passthrough_cols, *func(texts)

    return map_batches(
        projected,
        process_partition,
        StructType(projected.schema.fields[:-1] + StructType.fromDDL(fields).fields),
    )


def summarize_texts(
    df: DataFrame, func: Callable[[Iterator[pa.Array]], Iterable[Sequence]], fields: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of UTF-8 text slices. It may yield any number of rows of `fields`."""
    return map_batches(
        df.select(text_bytes()),
        lambda batches: func(t for (t,) in iter_text_slices(batches)),
        fields,
    )


def iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Yield each batch's columns in slices of about `SLICE_BYTES` of text. The text column must come last."""
    for batch in batches:
        for start, end in chunk_offsets_by_size(
            flatten(batch.columns[-1])[1], SLICE_BYTES
        ):
            yield batch.slice(start, end - start).columns


def chunk_offsets_by_size(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Split the values delimited by `offsets` into index ranges that exceed `chunk_size` by at most their last value."""
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(offsets) - 1])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each value, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary or string array's data buffer, and the offsets of its values in that view."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes. Many times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of `data` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_codes(
    dictionary: pa.Array, codes: np.ndarray | pa.Array, code_offsets: np.ndarray
) -> pa.Array:
    """Look up each code in `dictionary`, and concatenate the bytes between consecutive `code_offsets` into one value."""
    data, byte_offsets = flatten(dictionary.take(codes))
    return build_binary_array(data, byte_offsets[code_offsets])


def unpack_ids(packed: pa.Array) -> pa.Array:
    """Unpack binary values of little-endian 32-bit integers into integer lists."""
    data, offsets = flatten(packed)
    return pa.ListArray.from_arrays((offsets // 4).astype(np.int32), data.view("<i4"))
