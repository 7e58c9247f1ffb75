"""Binary files on shared storage, written and read by tasks.

Every attempt of a task writes a file of its own name; the job then lists the
files of the attempts that succeeded. A lost executor or a second attempt can
therefore leave an unlisted file behind, but never a half-written or doubled one
that a reader would use.
"""

from __future__ import annotations

import uuid

from pyarrow import fs

from vitrine.sources.datasets import resolve


def attempt_name(part: int, suffix: str) -> str:
    return f"part-{part:05d}-{uuid.uuid4().hex[:12]}{suffix}"


def create(folder: str, name: str):
    """A new file ``name`` in ``folder``, opened for writing."""
    system, path = resolve(folder)
    system.create_dir(path, recursive=True)
    return system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(uri: str):
    """A file opened for reading at any place."""
    system, path = resolve(uri)
    return system.open_input_file(path)


def write_bytes(folder: str, name: str, data: bytes) -> None:
    with create(folder, name) as out:
        out.write(data)


def read_bytes(uri: str) -> bytes:
    with open_file(uri) as source:
        return source.read()


def list_files(folder: str, suffixes: tuple[str, ...]) -> list[tuple[str, int]]:
    """Names and sizes of the files directly in ``folder`` that end in one of ``suffixes``."""
    system, path = resolve(folder)
    found = system.get_file_info(fs.FileSelector(path))
    return sorted((f.base_name, f.size) for f in found
                  if f.type == fs.FileType.File and f.base_name.endswith(suffixes))


def exists(uri: str) -> bool:
    system, path = resolve(uri)
    return system.get_file_info(path).type == fs.FileType.File
