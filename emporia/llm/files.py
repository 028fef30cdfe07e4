"""Files that tasks write and read themselves, on any store that Arrow can open."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyarrow import fs


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there; a plain path is local."""
    if uri.startswith("/") or uri.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_whole(uri: str, data: Iterable[bytes]) -> None:
    """Write a file under a name of its own and rename it once it is complete."""
    files, path = store(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    with files.open_output_stream(part := f"{path}.{uuid.uuid4().hex}") as out:
        for piece in data:
            out.write(piece)
    files.move(part, path)
