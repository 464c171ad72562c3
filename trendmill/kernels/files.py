"""Single-file I/O from inside a task, on any file system that PyArrow supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem


def open_binary(location: str) -> BinaryIO:
    """Open a file by its full path for binary reading, without decompressing it."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_stream(path, compression=None)


@contextmanager
def writing(location: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file, then rename it to ``location`` on success."""
    file_system, path = _resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe="/:@"))
