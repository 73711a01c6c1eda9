"""Files that tasks write to and read from shared storage."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def write_once(uri: str, data: bytes) -> None:
    """Write a file under its final name only when it is whole.

    Repeated attempts of a task replace each other's equal files.
    """
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    unfinished = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished, compression=None) as out:
        out.write(data)
    store.move(unfinished, path)


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing, as plain bytes whatever its suffix."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, as plain bytes whatever its suffix."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_stream(path, compression=None)
