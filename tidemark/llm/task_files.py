"""Helpers for reading and writing custom file formats from Spark tasks on any Arrow-supported file system."""

from __future__ import annotations

import uuid
from collections.abc import Container

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem

from tidemark.folder import Folder


def require_new_folder(folder: Folder) -> Folder:
    if folder.exists():
        raise FileExistsError(f"{folder} exists already; choose a new path")
    return folder


def hide_orphan_files(folder: Folder, committed_files: Container[str]) -> None:
    """Hide part files left by task attempts whose results Spark never accepted."""
    for name in folder.names():
        if name.startswith("part-") and name not in committed_files:
            (folder / name).move_to(folder / f"_draft-{uuid.uuid4().hex}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for range reads."""
    filesystem, folder = FileSystem.from_uri(folder_uri)
    return filesystem.open_input_file(f"{folder}/{name}")


class AtomicOutputFile:
    """An output file that is written to a hidden temporary path and renamed once complete.

    The final name includes a content digest, so a retried or speculative task never changes data
    that another attempt has reported. A failed attempt leaves no visible partial file.
    """

    def __init__(self, folder_uri: str) -> None:
        self._files, self._folder = FileSystem.from_uri(folder_uri)
        self._files.create_dir(self._folder)
        self._path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(
            self._path, compression=None, buffer_size=1 << 20
        )
        self._digest = xxhash.xxh3_64()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Write `content`, and return its offset and length."""
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)
        return self.size - len(content), len(content)

    def publish(self, part_number: int, suffix: str) -> str:
        """Close and rename the file, and return its final name."""
        self._stream.close()
        name = f"part-{part_number:07d}-{self._digest.hexdigest()}{suffix}"
        self._files.move(self._path, f"{self._folder}/{name}")
        return name
