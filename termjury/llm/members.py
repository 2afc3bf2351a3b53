"""Files of gzip members that tasks append to and read by byte range.

Addresses may name any store that PyArrow can open: a shared mount, HDFS or an object store.
"""

import posixpath
import uuid
import zlib
from urllib.parse import quote

from pyarrow import fs

LOCATION_TYPE = "struct<file:string,offset:long,length:long>"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_MAX_OPEN_FILES = 16


class MemberWriter:
    """Appends members to new files in ``folder``, starting another after ``file_bytes``.

    Every file gets a fresh name, so two attempts at a task never write to the same one. It ends
    in ".open" until the task has written all its files.
    """

    def __init__(
        self, folder: str, suffix: str, file_bytes: float = float("inf")
    ) -> None:
        self.folder = folder
        self.suffix = suffix
        self.file_bytes = file_bytes
        self.store, self.path = _resolve_filesystem(folder)
        self.names = []
        self.stream = None
        self.offset = 0

    def add(self, content: bytes) -> dict:
        """Compress and append ``content``, and return its place."""
        if self.stream is None or self.offset >= self.file_bytes:
            self._next_file()
        length = self.stream.write(zlib.compress(content, wbits=_GZIP_WBITS))
        self.offset += length
        file = f"{self.folder}/{self.names[-1]}"
        return {"file": file, "offset": self.offset - length, "length": length}

    def _next_file(self) -> None:
        if self.stream is None:
            self.store.create_dir(self.path)
        else:
            self.stream.close()
        self.names.append(uuid.uuid4().hex + self.suffix)
        path = posixpath.join(self.path, f"{self.names[-1]}.open")
        self.stream = self.store.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )
        self.offset = 0

    def __enter__(self) -> "MemberWriter":
        return self

    def __exit__(self, failure: type | None, *_: object) -> None:
        if self.stream is not None:
            self.stream.close()
        for name in () if failure else self.names:
            path = posixpath.join(self.path, name)
            self.store.move(f"{path}.open", path)


class MemberReader:
    """Reads members by their place, keeping the last few files open."""

    def __init__(self) -> None:
        self.files = {}

    def read(self, file: str, offset: int, length: int) -> bytes:
        """The content of the member that fills this range."""
        if file not in self.files:
            if len(self.files) == _MAX_OPEN_FILES:
                self.files.pop(next(iter(self.files))).close()
            store, path = _resolve_filesystem(file)
            self.files[file] = store.open_input_file(path)
        return zlib.decompress(self.files[file].read_at(length, offset), _GZIP_WBITS)

    def __enter__(self) -> "MemberReader":
        return self

    def __exit__(self, *_: object) -> None:
        for file in self.files.values():
            file.close()


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Hadoop leaves addresses unescaped and has a scheme of its own for S3."""
    scheme, _, rest = address.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
