"""Files that tasks read and write themselves, in storage that all executors share."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a folder's path or URI, and the folder's path in it."""
    local = re.fullmatch(r"(?:file:/*)?(/?.*)", path) if "://" not in path or path.startswith("file:") else None
    if local:
        return fs.LocalFileSystem(), "/" + local[1].lstrip("/") if path.startswith("file:") else path
    return fs.FileSystem.from_uri(path)
