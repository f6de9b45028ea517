"""Reaching shared files from inside a task."""

import re

from pyarrow.fs import FileSystem


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """The file system of an absolute URI and the path on it. Hadoop's ``s3a`` is Arrow's ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
