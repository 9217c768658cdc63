"""List and read a directory tree on the executors.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, but a file such as
``_draft.csv`` is still a valid export. Tasks therefore list and open the files directly, using
Arrow's file systems (local or mounted, HDFS, S3, GCS, Azure).
"""

import io
import math
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nudgeworks.session import checkpoint_to_shared_dir, get_parallelism
from nudgeworks.sources import storage

CHUNK_BYTES = 8 << 20
_BYTES_PER_TASK = 128 << 20
_OPEN_COST_BYTES = 64 << 10
_ENTRIES_PER_BATCH = 10_000
_ENTRIES_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "n_bytes": pa.int64(),
        "turn": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


class UnsupportedFileSystemError(ValueError):
    """Raised when Arrow cannot open a location that Spark can access."""


def read_whole_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read ``file_path`` and ``file_text`` with Spark's reader, for file systems Arrow does not support.

    Each file must be under 2 GB, and empty files are not listed. Non-empty hidden files raise an error
    rather than being silently skipped.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    if (files_df.selectExpr("sum(length)").first()[0] or 0) < storage.n_bytes(
        spark, location
    ):
        raise ValueError(
            f"Files whose names begin with '_' or '.' cannot be read from the file system of {location}"
        )
    depth = storage.to_absolute_uri(spark, location).rstrip("/").count("/") + 1
    relative_path_expr = (
        f"substring_index(path, '/', -greatest(size(split(path, '/')) - {depth}, 1))"
    )
    return files_df.selectExpr(
        f"{relative_path_expr} AS file_path",
        "make_valid_utf8(string(content)) AS file_text",
    )


@dataclass(frozen=True)
class FileTree:
    """A listing of the files under ``root``, with the ``largest`` file size and the number of read tasks.

    ``files`` has each file's relative ``file_path``, ``n_bytes``, and round-robin index for task assignment (``turn``).
    """

    system: fs.FileSystem
    root: str
    files: DataFrame
    largest: int
    n_tasks: int

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "FileTree":
        """List a directory tree or a single file, running one Spark job per directory level."""
        storage.require_exists(spark, location)
        system, root = _open_uri(storage.to_absolute_uri(spark, location))
        root_info = system.get_file_info(root)
        root, name = posixpath.split(root) if root_info.is_file else (root, "")
        entries_df = level_df = spark.createDataFrame(
            pa.table(
                [[name], [root_info.size], [0], [not root_info.is_file]],
                schema=_ENTRIES_SCHEMA,
            )
        )
        n_folders = int(not root_info.is_file)
        while n_folders:
            folders_df = level_df.filter("is_folder").repartition(
                min(n_folders, get_parallelism(spark)), "file_path"
            )
            level_df = checkpoint_to_shared_dir(
                folders_df.mapInArrow(
                    partial(_list_folders, system, root), entries_df.schema
                )
            )
            entries_df = entries_df.union(level_df)
            n_folders = level_df.filter("is_folder").count()
        files_df = entries_df.filter("NOT is_folder").drop("is_folder")
        cost_bytes, max_file_bytes = files_df.selectExpr(
            f"sum(n_bytes + {_OPEN_COST_BYTES})", "max(n_bytes)"
        ).first()
        return cls(
            system,
            root,
            files_df,
            max_file_bytes or 0,
            max(get_parallelism(spark), math.ceil((cost_bytes or 0) / _BYTES_PER_TASK)),
        )

    def with_text(self, chunks_df: DataFrame) -> DataFrame:
        """Add ``text`` to numbered file chunks, containing the lines that begin in the byte range ``[start, stop)``.

        If ``stop`` is null, only the file's first non-empty line is returned.
        """
        partitioned_df = chunks_df.repartitionById(
            self.n_tasks, expr(f"int((turn + piece_no) % {self.n_tasks})")
        )
        schema = chunks_df.selectExpr("*", "string(NULL) AS text").schema
        return partitioned_df.mapInArrow(
            partial(_read_chunks, self.system, self.root), schema
        )


def _open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    try:
        return fs.FileSystem.from_uri(
            quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@%")
        )
    except (pa.ArrowInvalid, OSError) as error:
        raise UnsupportedFileSystemError(f"Arrow cannot open {uri}") from error


def _is_data_entry(info: fs.FileInfo) -> bool:
    """Return whether an entry is a directory or a file, excluding Hadoop's checksum sidecars for local files."""
    is_checksum = info.base_name.startswith(".") and info.base_name.endswith(".crc")
    return info.type == fs.FileType.Directory or (info.is_file and not is_checksum)


def _list_folders(
    system: fs.FileSystem, root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for folder in (
        name for batch in batches for name in batch["file_path"].to_pylist()
    ):
        file_infos = filter(
            _is_data_entry,
            system.get_file_info(fs.FileSelector(posixpath.join(root, folder))),
        )
        entries = (
            (
                posixpath.join(folder, info.base_name),
                info.size,
                round_robin_index,
                not info.is_file,
            )
            for round_robin_index, info in enumerate(
                file_infos, start=zlib.crc32(folder.encode())
            )
        )
        while batch_entries := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch_entries))), _ENTRIES_SCHEMA)


def _read_lines(system: fs.FileSystem, path: str, start: int, stop: int | None) -> str:
    if stop is not None and start >= stop:
        return ""
    with io.BufferedReader(system.open_input_file(path)) as file:
        if stop is None:
            lines = io.TextIOWrapper(file, "utf-8-sig", errors="replace", newline="\n")
            return next((line for line in lines if line not in ("\n", "\r\n")), "")
        if start:
            file.seek(start - 1)
            file.readline()
        content = file.read(max(stop - file.tell(), 0))
        if content and not content.endswith(b"\n"):
            content += file.readline()
    return content.decode("utf-8" if start else "utf-8-sig", errors="replace")


def _read_chunks(
    system: fs.FileSystem, root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_chars = [], 0
        for n_read, chunk in enumerate(batch.to_pylist(), start=1):
            texts.append(
                _read_lines(
                    system,
                    posixpath.join(root, chunk["file_path"]),
                    chunk["start"],
                    chunk["stop"],
                )
            )
            n_chars += len(texts[-1])
            if n_chars >= CHUNK_BYTES or n_read == batch.num_rows:
                yield batch.slice(n_read - len(texts), len(texts)).append_column(
                    "text", pa.array(texts, pa.string())
                )
                texts, n_chars = [], 0
