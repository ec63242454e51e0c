"""File I/O for Spark tasks, either directly through PyArrow or as bytes that Spark reads and writes."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

# URI schemes that PyArrow can open without a JVM.
_DIRECT_SCHEMES = ("file:", "s3:", "gs:")
_BUFFER_BYTES = 1 << 20
PIECE_BYTES = 1 << 20


def supports_direct_access(uri: str) -> bool:
    """Return whether tasks can directly open files under a fully qualified URI."""
    return uri.startswith(_DIRECT_SCHEMES)


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def open_file(uri: str, content: bytes | None) -> BinaryIO:
    """Open a file for reading, using ``content`` if Spark has already loaded it."""
    if content is not None:
        return io.BytesIO(content)
    if not supports_direct_access(uri):
        raise FileNotFoundError(uri)
    filesystem, path = _resolve(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


class TaskFileWriter:
    """Writes a task's files to a directory, or buffers them for Spark to write if direct access is unsupported."""

    def __init__(self, folder_uri: str) -> None:
        self._folder_uri = folder_uri
        self._held: list[tuple[str, bytes]] = []

    @contextmanager
    def create(self, name: str) -> Iterator[BinaryIO]:
        """Open a file that is committed to ``name`` on success, so failed or retried tasks never leave it partial."""
        if not supports_direct_access(self._folder_uri):
            yield (buffer := io.BytesIO())
            self._held.append((name, buffer.getvalue()))
            return
        filesystem, folder = _resolve(self._folder_uri)
        filesystem.create_dir(folder)
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
        filesystem.move(temp_path, f"{folder}/{name}")

    def take_pieces(self) -> Iterator[dict]:
        """Drain the buffered files as chunks, using each file's last byte (``ending``) as the delimiter.

        Chunks omit the trailing delimiter, which a line-based writer restores as its line separator.
        """
        while self._held:
            (name, content), start = self._held.pop(), 0
            while start < len(content):
                end = content.index(
                    content[-1], min(start + PIECE_BYTES, len(content) - 1)
                )
                yield {
                    "file": name,
                    "ending": content[-1],
                    "start": start,
                    "data": content[start:end],
                }
                start = end + 1
