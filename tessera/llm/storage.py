"""Binary files written and read by Spark tasks in a shared folder, on any store that pyarrow knows."""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or plain absolute path, and the path in it."""
    return fs.FileSystem.from_uri(uri if ":" in uri.split("/", 1)[0] else f"file://{uri}")


class WholeFile:
    """A file that appears under its name only when complete.

    A task that is lost or run twice leaves nothing half-written: the bytes go
    to a name of their own, which replaces the final name at the end.
    """

    def __init__(self, uri: str):
        self.store, self.path = locate(uri)
        self.draft = f"{self.path}.{uuid.uuid4().hex}.draft"

    def __enter__(self):
        self.store.create_dir(self.path.rsplit("/", 1)[0], recursive=True)
        self.stream = self.store.open_output_stream(self.draft)
        return self.stream

    def __exit__(self, kind, error, trace):
        self.stream.close()
        if kind is None:
            self.store.move(self.draft, self.path)
        else:
            self.store.delete_file(self.draft)


def read_range(store: fs.FileSystem, path: str, start: int, length: int) -> bytes:
    with store.open_input_file(path) as file:
        return file.read_at(length, start)
