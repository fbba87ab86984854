"""Byte-level file operations that run on executors via `mapInArrow`.

Spark's sources skip empty files and its writers cannot reproduce a file byte for byte, so these
operations use Arrow filesystems. Files are streamed rather than read fully into memory.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

Batches = Iterable[pa.RecordBatch]

IN_PROGRESS_DIR = "_incoming"
LISTING_SCHEMA = "path string, size_bytes long, written_at long"
_CHUNK_BYTES = 1 << 20
_OBJECT_STORES = ("s3", "gcs")


def list_files(zone: str, batches: Batches) -> Batches:
    """Recursively list the files at each `entry`, with `path`, `size_bytes` and `written_at` (epoch milliseconds)."""
    system, root = resolve_filesystem(zone)
    for batch in batches:
        for entry in system.get_file_info(
            [f"{root}/{name}" for name in batch["entry"].to_pylist()]
        ):
            file_infos = (
                [entry]
                if entry.is_file
                else system.get_file_info(fs.FileSelector(entry.path, recursive=True))
            )
            files = [file for file in file_infos if file.is_file]
            columns = {
                "path": pa.array(
                    [posixpath.relpath(file.path, root) for file in files], pa.string()
                ),
                "size_bytes": pa.array([file.size for file in files], pa.int64()),
                "written_at": pa.array(
                    [file.mtime_ns // 10**6 for file in files], pa.int64()
                ),
            }
            yield pa.record_batch(columns)


def write_files(zone: str, batches: Batches) -> Batches:
    """Write each row's binary `content` to its `path` and yield the written paths."""
    system, root = resolve_filesystem(zone)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with new_file(system, root, path) as target:
                target.write(content.as_buffer())
        yield batch.select(["path"])


def copy_files(source_zone: str, target_zone: str, batches: Batches) -> Batches:
    """Copy the file at each row's `path` to its `target_path` in the target zone.

    Copies within the same object store run server-side, so no data passes through the task.
    """
    source_system, source_root = resolve_filesystem(source_zone)
    target_system, target_root = resolve_filesystem(target_zone)
    same_object_store = (
        source_system.type_name in _OBJECT_STORES
        and source_system.equals(target_system)
    )
    for batch in batches:
        for path, target_path in zip(
            batch["path"].to_pylist(), batch["target_path"].to_pylist()
        ):
            if same_object_store:
                source_system.copy_file(
                    f"{source_root}/{path}", f"{target_root}/{target_path}"
                )
            else:
                with new_file(target_system, target_root, target_path) as target:
                    _copy_to_stream(source_system, f"{source_root}/{path}", target)
        yield batch


def join_parts(parts_folder: str, zone: str, batches: Batches) -> Batches:
    """Concatenate each row's `header` and all CSV files in `parts_folder` into one file at its `path` in the zone."""
    parts_system, parts_root = resolve_filesystem(parts_folder)
    parts = [
        part.path
        for part in parts_system.get_file_info(fs.FileSelector(parts_root))
        if part.extension == "csv"
    ]
    for batch in batches:
        for row in batch.to_pylist():
            with new_file(*resolve_filesystem(zone), row["path"]) as target:
                target.write(row["header"].encode())
                for part in sorted(parts):
                    _copy_to_stream(parts_system, part, target)
        yield batch


def hash_files(zone: str, batches: Batches) -> Batches:
    """Add the `sha256` checksum of the file at each row's `path`."""
    system, root = resolve_filesystem(zone)
    for batch in batches:
        digests = []
        for path in batch["path"].to_pylist():
            digest = hashlib.sha256()
            with system.open_input_stream(f"{root}/{path}", compression=None) as source:
                while chunk := source.read(_CHUNK_BYTES):
                    digest.update(chunk)
            digests.append(digest.hexdigest())
        yield batch.append_column("sha256", pa.array(digests, pa.string()))


def resolve_filesystem(zone: str) -> tuple[fs.FileSystem, str]:
    """Resolve a directory URI to its filesystem and its path within that filesystem."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", zone))


@contextmanager
def new_file(system: fs.FileSystem, root: str, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary path and then rename, so a failed or retried task never exposes a partial file.

    Object stores are written directly, because an object is only visible once closed and a rename would copy it.
    """
    temp_path = f"{root}/{IN_PROGRESS_DIR}/{uuid.uuid4().hex}"
    final_path = f"{root}/{path}"
    if system.type_name in _OBJECT_STORES:
        with system.open_output_stream(final_path, compression=None) as stream:
            yield stream
        return
    system.create_dir(posixpath.dirname(temp_path))
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.create_dir(posixpath.dirname(final_path))
    system.move(temp_path, final_path)


def _copy_to_stream(system: fs.FileSystem, path: str, target: pa.NativeFile) -> None:
    with system.open_input_stream(path, compression=None) as source:
        shutil.copyfileobj(source, target, _CHUNK_BYTES)
