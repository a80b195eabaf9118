"""Apply NumPy functions to a DataFrame's text column in slices of a few megabytes.

Task memory is bounded by the larger of one slice and one text, regardless of partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewright.functions import ColumnOrName, column
from lakewright.llm.arrays import sizes_to_offsets, find, sizes_to_group_ids
from lakewright.operators.layout import repartition_small_input

# Words are delimited by these ASCII whitespace characters only.
WHITESPACE_BYTES = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2 * 1024 * 1024
SLICE_ROWS = 1024

# Takes a slice's UTF-8 texts, plus any extra columns as keyword arguments; returns output columns by name.
TextBatchFunction = Callable[..., Mapping[str, Sequence]]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, repartitioning if the input is too small to use all cores."""
    return repartition_small_input(docs.select("doc_id", "text"))


def map_texts_to_struct(
    batch_fn: TextBatchFunction,
    output_ddl: str,
    text: ColumnOrName,
    slice_bytes: int = SLICE_BYTES,
    **further: Column
) -> Column:
    """Apply ``batch_fn`` to ``text`` and return a struct column with the schema ``output_ddl``.

    Null texts are passed as empty bytes.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, columns in _iter_slices(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield _to_record_batch(
                batch_fn(texts, **columns), arrow_schema
            ).to_struct_array()

    arguments = F.struct(
        _to_utf8_bytes(text), *(value.alias(name) for name, value in further.items())
    )
    # Marked nondeterministic only to stop the optimiser from evaluating the UDF again for a filter on its result.
    return F.arrow_udf(compute_batches, schema).asNondeterministic()(arguments)


def flat_map_texts(
    docs: DataFrame,
    batch_fn: TextBatchFunction,
    output_ddl: str,
    keep: Sequence[str] = (),
    further: Sequence[str] = (),
) -> DataFrame:
    """Map each slice of ``docs`` to any number of rows with the columns in ``keep`` and ``output_ddl``.

    To pass ``keep`` columns through, ``batch_fn`` must also return ``text_index``, the index of each output row's
    source text.
    """
    schema = StructType([*docs.select(*keep).schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, columns in _iter_slices(batches, SLICE_BYTES):
            result = batch_fn(texts, **{name: columns[name] for name in further})
            passthrough = {
                name: columns[name].take(result["text_index"]) for name in keep
            }
            yield _to_record_batch({**passthrough, **result}, arrow_schema)

    return docs.select(_to_utf8_bytes("text"), *keep, *further).mapInArrow(
        compute_batches, schema
    )


def build_struct_lists(sizes: Sequence[int], **fields: Sequence) -> pa.Array:
    """Build an Arrow array of struct lists from the list sizes and flattened field values."""
    structs = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), structs)


def build_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``data`` at the given byte offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value that is stable across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        joined: the texts, joined and enclosed by newlines. ``starts``, ``ends`` and ``text_starts`` are byte offsets
            into it.
        counts: the word count of each text.
        bounds: the index of each text's first word, followed by the total word count.
        text_index: the index of the text that contains each word.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE_BYTES):
        self._separators = separators
        self.joined = b"\n".join([b"", *texts, b""])
        in_word = np.frombuffer(
            self.joined.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.text_index = sizes_to_group_ids(self.counts)

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index into them."""
        words = build_binary_array(
            self.joined.translate(None, self._separators),
            sizes_to_offsets(self.ends - self.starts),
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary.to_numpy(
            zero_copy_only=False
        ), encoded.indices.to_numpy().astype(np.int64)

    def code_points(self, offsets: np.ndarray, text_index: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``joined`` to code point offsets within their texts."""
        trailing_bytes = np.flatnonzero(
            np.frombuffer(self.joined, np.uint8) & 0xC0 == 0x80
        )
        starts = self.text_starts[text_index]
        return (
            offsets
            - starts
            - (
                np.searchsorted(trailing_bytes, offsets)
                - np.searchsorted(trailing_bytes, starts)
            )
        )

    def in_repeated_triple(self, word_ids: np.ndarray) -> np.ndarray:
        """Flag the words in any trigram that repeats within its text. Matching is exact, with no hashing."""
        radix = int(word_ids.max(initial=0)) + 1
        starts = np.flatnonzero(self.text_index[:-2] == self.text_index[2:])
        trigram_keys = self.text_index[starts]
        for offset in range(3):
            if (int(trigram_keys.max(initial=0)) + 1) * radix >= 2**63:
                trigram_keys = np.unique(trigram_keys, return_inverse=True)[1]
            trigram_keys = trigram_keys * radix + word_ids[starts + offset]
        sorted_keys = np.sort(trigram_keys)
        repeated = starts[
            find(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], trigram_keys)[0]
        ]
        covered = np.zeros(len(word_ids), bool)
        covered[repeated] = covered[repeated + 1] = covered[repeated + 2] = True
        return covered


def _to_utf8_bytes(text: ColumnOrName) -> Column:
    return (
        F.make_valid_utf8(F.coalesce(column(text), F.lit("")))
        .cast("binary")
        .alias("text")
    )


def _iter_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[tuple[list[bytes], dict[str, pa.Array]]]:
    """Yield the texts and remaining columns of each slice. A text larger than ``slice_bytes`` gets its own slice."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            max_rows = (
                int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right"))
                - 1
                - start
            )
            batch_slice = batch.slice(start, min(max(max_rows, 1), SLICE_ROWS))
            yield batch_slice["text"].to_pylist(), {
                name: batch_slice[name] for name in batch_slice.schema.names[1:]
            }
            start += batch_slice.num_rows
        # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory while they are idle.
        pa.default_memory_pool().release_unused()


def _to_record_batch(
    columns: Mapping[str, Sequence], schema: pa.Schema
) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )
