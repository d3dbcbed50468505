"""List, write and read gzip files by exact object key on the executors.

Spark's writers generate their own file names, and its readers must collect a full directory listing on the driver
before reading. Neither suits an archive mirror, whose keys are already known and may number in the billions. Daily
files are small, so each task issues several requests concurrently.
"""

import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from airtrust.scale.parallel import get_parallelism
from airtrust.scale.scratch import materialize
from airtrust.sources.files import Folder

_FILES_PER_BATCH = 64
_MAX_CONCURRENT_REQUESTS = 16
_FOLDERS_PER_TASK = 4
_READ_CHUNK_BYTES = 2**20
_GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)
_UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _create_request_pool(fs: FileSystem) -> ThreadPoolExecutor:
    return ThreadPoolExecutor(
        1 if fs.type_name == "local" else _MAX_CONCURRENT_REQUESTS
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _FILES_PER_BATCH):
            yield batch.slice(offset, _FILES_PER_BATCH)


def _read_bytes(fs: FileSystem, path: str) -> bytes:
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _try_decompress(content: bytes | None) -> bytes | None:
    """Decompress gzip content, or return None if it is missing, empty, truncated or corrupt."""
    try:
        return gzip.decompress(content) if content else None
    except _GZIP_ERRORS:
        return None


def list_objects(root: Folder, prefixes: Sequence[str]) -> DataFrame:
    """List ``object_key``, ``size_bytes`` and ``modified_at`` for all files under the prefixes, including empty files."""
    uri = root.uri

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_file_system(uri)
        with _create_request_pool(fs) as pool:
            for batch in _slice_batches(batches):
                paths = [
                    f"{base_path}/{prefix}" for prefix in batch["prefix"].to_pylist()
                ]
                selectors = [
                    FileSelector(path, allow_not_found=True, recursive=True)
                    for path in paths
                ]
                for entries in pool.map(fs.get_file_info, selectors):
                    files = [entry for entry in entries if entry.is_file]
                    yield pa.record_batch(
                        {
                            "object_key": pa.array(
                                [
                                    file.path[len(base_path) :].lstrip("/")
                                    for file in files
                                ],
                                pa.string(),
                            ),
                            "size_bytes": pa.array(
                                [file.size for file in files], pa.int64()
                            ),
                            "modified_at": pa.array(
                                [file.mtime for file in files], _UTC_TIMESTAMP_TYPE
                            ),
                        }
                    )

    prefixes_df = root.spark.createDataFrame(
        pa.table({"prefix": pa.array(prefixes, pa.string())})
    )
    schema = "object_key string, size_bytes bigint, modified_at timestamp"
    return prefixes_df.repartition(get_parallelism(root.spark), "prefix").mapInArrow(
        list_batches, schema
    )


def list_objects_recursive(root: Folder, prefix: str = "") -> DataFrame:
    """List the ``object_key`` of every file under a prefix, in any directory layout, including hidden and empty files.

    A single task traverses breadth-first until there are enough directories for all tasks, which list them in parallel.
    """
    uri = root.uri
    num_tasks = get_parallelism(root.spark)

    def list_directories(
        fs: FileSystem, base_path: str, directories: Sequence[str], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        selectors = [
            FileSelector(f"{base_path}/{key}".rstrip("/"), True, recursive)
            for key in directories
        ]
        with _create_request_pool(fs) as pool:
            for entries in pool.map(fs.get_file_info, selectors):
                keys = pa.array(
                    [entry.path[len(base_path) :].lstrip("/") for entry in entries],
                    pa.string(),
                )
                is_file = pa.array([entry.is_file for entry in entries], pa.bool_())
                yield pa.record_batch({"object_key": keys, "is_file": is_file})

    def list_top_levels(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directories = [prefix]
        while 0 < len(directories) < _FOLDERS_PER_TASK * num_tasks:
            entries = pa.concat_batches(
                list(
                    list_directories(
                        *_resolve_file_system(uri), directories, recursive=False
                    )
                )
            )
            yield entries.filter(entries["is_file"])
            directories = (
                entries["object_key"].filter(pc.invert(entries["is_file"])).to_pylist()
            )
        if directories:
            yield pa.record_batch(
                {"object_key": directories, "is_file": [False] * len(directories)}
            )

    def list_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_file_system(uri)
        for batch in _slice_batches(batches):
            yield batch
            yield from list_directories(
                fs,
                base_path,
                batch["object_key"].filter(pc.invert(batch["is_file"])).to_pylist(),
                True,
            )

    schema = "object_key string, is_file boolean"
    top_levels_df = (
        root.spark.range(1, numPartitions=1)
        .mapInArrow(list_top_levels, schema)
        .repartition(num_tasks, "object_key")
    )
    return (
        top_levels_df.mapInArrow(list_subtrees, schema)
        .filter("is_file")
        .select("object_key")
    )


def hash_objects(root: Folder, keys_df: DataFrame, unpacked: bool = False) -> DataFrame:
    """Return each ``object_key`` with the SHA-256 ``digest`` of its file, read in chunks.

    If ``unpacked`` is set, hash the decompressed bytes. The digest is then null unless the entire file is valid gzip.
    """
    uri = root.uri

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_file_system(uri)

        def hash_object(key: str) -> str | None:
            hasher = hashlib.sha256()
            with fs.open_input_file(f"{base_path}/{key}") as file:
                stream = gzip.GzipFile(fileobj=file, mode="rb") if unpacked else file
                try:
                    while chunk := stream.read(_READ_CHUNK_BYTES):
                        hasher.update(chunk)
                except _GZIP_ERRORS:
                    return None
                return None if unpacked and not file.size() else hasher.hexdigest()

        with _create_request_pool(fs) as pool:
            for batch in _slice_batches(batches):
                yield batch.append_column(
                    "digest",
                    pa.array(
                        pool.map(hash_object, batch["object_key"].to_pylist()),
                        pa.string(),
                    ),
                )

    repartitioned_df = keys_df.select("object_key").repartition(
        get_parallelism(root.spark), "object_key"
    )
    return repartitioned_df.mapInArrow(hash_batches, "object_key string, digest string")


def store_objects(root: Folder, files_df: DataFrame) -> DataFrame:
    """Write each row's ``content`` to its ``object_key``, or its gzipped ``body`` if there is no ``content`` column.

    Existing objects are never overwritten. If the key holds different data and the row has a ``revision_key``, the file
    is written to that key instead. Returns the remaining columns with the ``object_key`` that was used.

    Each file is written to a unique temporary path and then renamed, so a key never holds a partial file and a retried
    task skips files that were already written.
    """
    uri = root.uri
    is_compressed = "content" in files_df.columns
    write_columns = [
        "content" if is_compressed else "body",
        "object_key",
        "revision_key",
    ]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_file_system(uri)
        fs.create_dir(f"{base_path}/incoming")

        def put_object(data: bytes, key: str, revision_key: str | None = None) -> str:
            target_path = f"{base_path}/{key}"
            temp_path = f"{base_path}/incoming/{uuid.uuid4().hex}"
            if not fs.get_file_info(target_path).is_file:
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(
                        data
                        if is_compressed
                        else gzip.compress(data, compresslevel=6, mtime=0)
                    )
                fs.create_dir(posixpath.dirname(target_path))
                fs.move(temp_path, target_path)
            elif revision_key and data != (
                _read_bytes(fs, target_path)
                if is_compressed
                else _try_decompress(_read_bytes(fs, target_path))
            ):
                return put_object(data, revision_key)
            return key

        with _create_request_pool(fs) as pool:
            for batch in _slice_batches(batches):
                keys = pool.map(
                    put_object, *[batch[name].to_pylist() for name in write_columns]
                )
                yield batch.drop_columns(write_columns).append_column(
                    "object_key", pa.array(keys, pa.string())
                )

    files_df = files_df.withColumn(
        write_columns[0], col(write_columns[0]).cast("binary")
    )
    files_df = (
        files_df
        if "revision_key" in files_df.columns
        else files_df.withColumn("revision_key", lit(""))
    )
    schema = files_df.drop(*write_columns).withColumn("object_key", lit("")).schema
    return materialize(
        files_df.repartition(get_parallelism(root.spark), "object_key").mapInArrow(
            write_batches, schema
        )
    )


def fetch_objects(root: Folder, keys_df: DataFrame) -> DataFrame:
    """Fetch each row's ``object_key`` and add ``stored_at``, the raw ``content`` and the decompressed ``body``.

    All three are null if the file is missing. A corrupt file has a null ``body`` and is flagged as ``unreadable``.
    """
    uri = root.uri

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_file_system(uri)

        def get_object(key: str) -> tuple:
            file_info = fs.get_file_info(f"{base_path}/{key}")
            content = _read_bytes(fs, file_info.path) if file_info.is_file else None
            return file_info.mtime, content, _try_decompress(content)

        with _create_request_pool(fs) as pool:
            for batch in _slice_batches(batches):
                mtimes, contents, bodies = zip(
                    *pool.map(get_object, batch["object_key"].to_pylist())
                )
                new_columns = (
                    pa.array(mtimes, _UTC_TIMESTAMP_TYPE),
                    pa.array(contents, pa.binary()),
                    pa.array(bodies, pa.binary()),
                )
                yield pa.record_batch(
                    [*batch.columns, *new_columns],
                    names=[*batch.schema.names, "stored_at", "content", "body"],
                )

    schema = StructType(
        [
            *keys_df.schema,
            *StructType.fromDDL("stored_at timestamp, content binary, body binary"),
        ]
    )
    fetched_df = keys_df.repartition(
        get_parallelism(root.spark), "object_key"
    ).mapInArrow(fetch_batches, schema)
    is_unreadable = col("content").isNotNull() & col("body").isNull()
    return fetched_df.withColumns(
        {"body": col("body").cast("string"), "unreadable": is_unreadable}
    )
