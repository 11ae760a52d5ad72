"""Files that tasks read and write themselves, in any store that pyarrow knows.

A task writes under a name of its own and reports it in its rows. Only files
named in the stored report count, so the leftovers of a failed or repeated
attempt are never read.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it of a path or URI such as Spark gives."""
    if re.match(r"(file:|/)", path):
        return fs.LocalFileSystem(), re.sub(r"^(file:)?/+", "/", path)
    return fs.FileSystem.from_uri(path)


def create(folder: str, stem: str, suffix: str) -> tuple[fs.FileSystem, str, str]:
    """A new file's file system, its path there, and the path to report."""
    store, root = locate(folder)
    store.create_dir(root, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    return store, f"{root}/{name}", f"{folder}/{name}"
