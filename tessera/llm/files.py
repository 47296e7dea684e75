"""Raw files in the shared folder, written and read by tasks."""

from __future__ import annotations

from pyarrow import fs


def shared_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or absolute path; ``file:/x`` is read as ``file:///x``."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)
