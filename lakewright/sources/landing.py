"""Landing area DataFrames: one row per delivered file, with ``file_path``, ``arrived_at`` and ``file_bytes``.

Paths start with the source department's folder. Jobs depend only on this schema, so they behave the same on a
folder tree and on a table into which many small files were packed.
"""

import re
import shutil
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions import ColumnOrName, column
from lakewright.operators.layout import (
    has_known_size,
    with_unknown_size,
    repartition_small_input,
)
from lakewright.operators.merge import filter_by_keys
from lakewright.operators.shaping import with_column_computed_once
from lakewright.session import staged
from lakewright.sources import splitting
from lakewright.sources.datasets import Dataset, create_rate_limited_reader
from lakewright.sources.folders import Folder
from lakewright.sources.splitting import SPLITTERS
from lakewright.sources.table import Table

# Pickle the splitters by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(splitting)

LANDING_FILES = Dataset(
    "landing_files",
    {"file_path": "string", "arrived_at": "timestamp", "file_bytes": "binary"},
)

NO_EXTENSION = "unknown"

# A file redelivered to the same path counts as a new delivery.
DELIVERY_KEY = ["file_path", "arrived_at"]

# Text files in a folder tree are read in parts of about this size.
PART_BYTES = 16 * 1024 * 1024

_MAX_VALUE_BYTES = 2**31 - 2**26
# Approximate compressed size of the largest value. With this much input per core, no single file causes skew.
_MAX_PACKED_FILE_BYTES = 256 * 1024 * 1024
_RECORDS_PER_BLOCK = 256
_FILES_PER_LISTING_BATCH = 10_000
_BYTES_PER_READ_BATCH = 16 * 1024 * 1024

# Column metadata key on ``file_path`` that stores the root folder the paths are relative to.
_ROOT = "landing_root"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def department(path: ColumnOrName = "file_path") -> Column:
    """Return the text before the first slash in a path."""
    return F.substring_index(path, "/", 1)


def file_name(path: ColumnOrName = "file_path") -> Column:
    """Return the text after the first slash in a path."""
    return F.substr(path, F.instr(path, "/") + 1)


def file_extension(name: ColumnOrName) -> Column:
    """Return the lowercased text after the last dot in a name, or ``unknown`` if there is no dot."""
    return F.when(
        column(name).contains("."), F.lower(F.substring_index(name, ".", -1))
    ).otherwise(NO_EXTENSION)


def select_folder_files(landing_df: DataFrame, folder: str) -> DataFrame:
    """Select all files in a department's folder and add ``file_name`` and ``file_extension``."""
    files_df = landing_df.filter(
        F.col("file_path").startswith(f"{folder}/")
    ).withColumn("file_name", file_name())
    return files_df.withColumn("file_extension", file_extension("file_name"))


def explode_records(files_df: DataFrame, *columns: str) -> DataFrame:
    """Explode each part's ``records`` into rows of ``file_path``, ``columns``, ``record_no`` and ``record``.

    ``record_no`` increases from 0 within a file, with gaps between parts. If a single part could hold much of the
    input, records are repartitioned in blocks across all cores to avoid skew.
    """
    exploded_df = files_df.select(
        "file_path",
        *columns,
        "part",
        F.posexplode("records").alias("record_no", "record"),
    )
    record_no = F.shiftleft(F.col("part").cast("bigint"), 32) + F.col("record_no")
    records_df = exploded_df.withColumn("record_no", record_no).drop("part")
    block_id = F.floor(F.col("record_no") / _RECORDS_PER_BLOCK)
    if not has_known_size(records_df):
        return records_df.repartition(
            files_df.sparkSession.sparkContext.defaultParallelism, "file_path", block_id
        )
    return repartition_small_input(
        records_df, "file_path", block_id, bytes_per_core=_MAX_PACKED_FILE_BYTES
    )


def select_files(
    landing_df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Select files matching ``keys_df`` on path and, if present, arrival time. ``left_anti`` excludes them instead.

    In a folder tree, only the selected files are opened. Spark would not push the join below the read on its own.
    """
    selected_df = filter_by_keys(landing_df, keys_df, DELIVERY_KEY, how)
    root = _get_landing_root(landing_df)
    return (
        selected_df.withColumn("file_bytes", _read_file_bytes(root))
        if root
        else selected_df
    )


def find_pending_files(landing_df: DataFrame, manifest: Table) -> DataFrame:
    """Return the deliveries that are not yet in the manifest."""
    return (
        select_files(landing_df, manifest.read(), "left_anti")
        if manifest.exists()
        else landing_df
    )


def split_files(
    files_df: DataFrame,
    splitter: Column,
    is_readable: Column,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Split each file into one row per zero-based ``part``, so that files of any size can be read in parallel.

    Each row has its part's ``file_bytes`` and the whole file's ``file_size_bytes``. A file packed into a table
    is a single value, so it has a single part.

    Args:
        splitter: the key in ``SPLITTERS`` to use for the file. If null, the file is not read.
        is_readable: whether a part's ``file_bytes`` are valid. If any part of a multi-part file is invalid or exceeds
            Spark's value size limit, the whole file is unreadable and is returned as a single part with null bytes.
    """
    root = _get_landing_root(files_df)
    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    if not root:
        return files_df.withColumns(
            {
                "part": F.lit(0),
                "file_size_bytes": F.octet_length("file_bytes").cast("bigint"),
            }
        )

    def read_part(
        file: pa.NativeFile, splitter: str | None, start: int, end: int
    ) -> bytes | None:
        return (
            SPLITTERS[splitter].part(file, start, end)
            if splitter and end - start <= _MAX_VALUE_BYTES
            else None
        )

    def with_file_bytes(df: DataFrame) -> DataFrame:
        repartitioned_df = with_unknown_size(df).repartition(
            num_partitions, "file_path", "part"
        )
        return repartitioned_df.withColumn(
            "file_bytes", _read_file_bytes(root, read_part, "splitter", "start", "end")
        )

    # With plain columns, Spark would push the reads below the file selection and the repartitioning.
    offsets_df = with_column_computed_once(
        files_df.drop("file_bytes").withColumn("splitter", splitter),
        "ends",
        _find_part_end_offsets(root, part_bytes),
    )
    exploded_df = offsets_df.select("*", F.posexplode("ends").alias("part", "end"))
    start = F.coalesce(F.get("ends", F.col("part") - 1), F.lit(0))
    parts_df = staged(
        exploded_df.withColumns(
            {"start": start, "file_size_bytes": F.element_at("ends", -1)}
        ).drop("ends")
    )

    multipart_df = with_file_bytes(
        parts_df.filter(F.col("end") - F.col("start") < F.col("file_size_bytes"))
    )
    flagged_df = with_column_computed_once(
        multipart_df, "damaged", ~F.coalesce(is_readable, F.lit(False))
    )
    damaged_df = staged(
        flagged_df.filter("damaged").select(*DELIVERY_KEY, "damaged").distinct()
    )
    filtered_df = parts_df.join(damaged_df, DELIVERY_KEY, "left").filter(
        "damaged IS NULL OR part = 0"
    )
    output_parts_df = filtered_df.withColumn(
        "splitter", F.when(F.isnull("damaged"), F.col("splitter"))
    )
    return with_file_bytes(output_parts_df).drop("damaged", "splitter", "start", "end")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list ``file_path``, ``arrived_at`` and ``file_size_bytes`` for all files, including empty ones.

    Subfolders are listed on the executors, and the result is materialized so that all steps of a job see the same
    files. ``arrived_at`` is the last modification time. Names starting with a dot or an underscore mark incomplete
    uploads and are skipped.
    """
    root = _to_arrow_uri(Folder(spark, folder).uri())

    def list_entries(folders_df: DataFrame, recursive: bool) -> DataFrame:
        def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base_path = pyarrow.fs.FileSystem.from_uri(root)
            for name in (
                name for batch in batches for name in batch["file_path"].to_pylist()
            ):
                selector = pyarrow.fs.FileSelector(
                    f"{base_path}/{name}".rstrip("/"), recursive=recursive
                )
                for file_infos in batched(
                    fs.get_file_info(selector), _FILES_PER_LISTING_BATCH
                ):
                    yield pa.record_batch(
                        {
                            "file_path": [
                                info.path.removeprefix(f"{base_path}/")
                                for info in file_infos
                            ],
                            "arrived_at": pa.array(
                                [info.mtime for info in file_infos],
                                pa.timestamp("us", "UTC"),
                            ),
                            "file_size_bytes": pa.array(
                                [info.size for info in file_infos], pa.int64()
                            ),
                        }
                    )

        entries_df = folders_df.mapInArrow(
            walk, "file_path string, arrived_at timestamp, file_size_bytes bigint"
        )
        return entries_df.filter(~F.col("file_path").rlike(r"(\A|/)[._]"))

    is_file = F.isnotnull("file_size_bytes")
    top_level_df = list_entries(
        spark.range(1, numPartitions=1).select(F.lit("").alias("file_path")),
        recursive=False,
    )
    nested_df = list_entries(
        top_level_df.filter(~is_file).repartition(
            spark.sparkContext.defaultParallelism
        ),
        recursive=True,
    )
    # Truncate to milliseconds to match the precision of Spark's built-in file sources.
    arrived_at = F.timestamp_millis(F.unix_millis("arrived_at"))
    return staged(
        top_level_df.union(nested_df)
        .filter(is_file)
        .withColumn("arrived_at", arrived_at)
    )


def read_landing_area(spark: SparkSession, root: str) -> DataFrame:
    """Read the files that ``list_files`` finds under ``root`` as a landing area DataFrame.

    A file is opened only if its bytes are used, after any filter on path or arrival time and after ``select_files``.
    """
    return read_delivered_files(root, list_files(spark, root))


def read_delivered_files(root: str, deliveries_df: DataFrame) -> DataFrame:
    """Read the given deliveries, keyed by path relative to ``root`` and arrival time, as a landing area DataFrame."""
    spark = deliveries_df.sparkSession
    root_uri = _to_arrow_uri(Folder(spark, root).uri())
    files_df = with_unknown_size(deliveries_df).repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    landing_df = files_df.select(
        *DELIVERY_KEY, _read_file_bytes(root_uri).alias("file_bytes")
    )
    return landing_df.withMetadata("file_path", {_ROOT: root_uri})


def stream_non_empty_files(
    spark: SparkSession, root: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the files that arrive under ``root``, using the landing area schema.

    An empty file triggers a micro-batch but yields no row, as Spark does not scan it. Use ``list_files`` to find those.
    """
    prefix = Folder(spark, root).uri() + "/"
    # Filtering on the metadata path lets Spark prune files before opening them; filtering on ``path`` does not.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    reader = create_rate_limited_reader(spark, batch_bytes).schema(_BINARY_FILE_SCHEMA)
    return reader.load(root, format="binaryFile", recursiveFileLookup=True).select(
        F.substr(path, F.lit(len(prefix) + 1)).alias("file_path"),
        F.col("modificationTime").alias("arrived_at"),
        F.col("content").alias("file_bytes"),
    )


def copy_files(
    files_df: DataFrame, folder: str, subfolder: Column | None = None
) -> int:
    """Write each row's ``file_bytes`` to ``file_name`` in ``folder`` on the executors, and return the file count.

    Names are escaped to a single path segment to prevent path traversal. ``subfolder`` nests each copy one level
    deeper. Writes are idempotent under task retries. Files in a folder tree are streamed from their source
    location, so they have no size limit.
    """
    target_uri = _to_arrow_uri(Folder(files_df.sparkSession, folder).uri())
    root = _get_landing_root(files_df)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, target_dir = pyarrow.fs.FileSystem.from_uri(target_uri)
        source_fs, source_dir = (
            pyarrow.fs.FileSystem.from_uri(root) if root else (None, None)
        )
        for batch in batches:
            for name, source in zip(batch["name"].to_pylist(), batch["source"]):
                target_fs.create_dir(f"{target_dir}/{name}".rpartition("/")[0])
                reader = (
                    source_fs.open_input_file(f"{source_dir}/{source}")
                    if root
                    else pa.BufferReader(source.as_buffer())
                )
                with reader, target_fs.open_output_stream(
                    f"{target_dir}/{name}", compression=None
                ) as writer:
                    shutil.copyfileobj(reader, writer, _BYTES_PER_READ_BATCH)
            yield batch.select(["name"])

    escaped_name = F.regexp_replace(
        F.regexp_replace("file_name", "%", "%25"), "/", "%2F"
    )
    relative_path = F.concat_ws(
        "/", F.lit(subfolder), F.regexp_replace(escaped_name, r"\A(\.*)\z", "%$1")
    )
    copies_df = files_df.select(
        relative_path, "file_path" if root else "file_bytes"
    ).toDF("name", "source")
    return copies_df.mapInArrow(write_batches, "name string").count()


def _get_landing_root(files_df: DataFrame) -> str | None:
    """Return the root folder of the files, or None if they are packed into a table."""
    return (
        files_df.schema["file_path"].metadata.get(_ROOT)
        if "file_path" in files_df.columns
        else None
    )


def _read_file_bytes(
    root: str,
    read_fn: Callable[..., bytes | None] = lambda file: file.read(),
    *extra_columns: str,
) -> Column:
    """Read the content of each row's ``file_path``, in batches of a few megabytes.

    ``read_fn`` receives the open file, plus the row's ``extra_columns`` as keyword arguments, and returns the bytes.
    """

    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for row_count, row in enumerate(batch.to_pylist(), start=1):
                with fs.open_input_file(f"{base_path}/{row.pop('file_path')}") as file:
                    contents.append(read_fn(file, **row))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BYTES_PER_READ_BATCH or row_count == len(batch):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    return F.arrow_udf(read_batches, "binary")(F.struct("file_path", *extra_columns))


def _find_part_end_offsets(root: str, part_bytes: int) -> Column:
    """Return the end offsets of the parts of each row's ``file_path``, using the row's ``splitter``."""

    def find_end_offsets(paths: pa.Array, splitters: pa.Array) -> pa.Array:
        (fs, base_path), end_offsets = pyarrow.fs.FileSystem.from_uri(root), []
        for path, splitter in zip(paths.to_pylist(), splitters.to_pylist()):
            with fs.open_input_file(f"{base_path}/{path}") as file:
                end_offsets.append(
                    [
                        *(
                            SPLITTERS[splitter].cuts(file, part_bytes)
                            if splitter
                            else ()
                        ),
                        file.size(),
                    ]
                )
        return pa.array(end_offsets, pa.list_(pa.int64()))

    return F.arrow_udf(find_end_offsets, "array<bigint>")("file_path", "splitter")


def _to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to its Arrow equivalent."""
    return re.sub(r"\As3[an]:", "s3:", re.sub(r"\Afile:/+", "/", hadoop_uri))
