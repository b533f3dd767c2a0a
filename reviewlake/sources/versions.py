"""Folders of tables that are replaced as a whole by setting one mark.

A root holds version folders and, in ``current``, an empty file for each version
that was ever published, named ``<number>.<version>``. The highest number counts.
Setting a mark is one step of the file system, so readers see all tables of the
old version or all of the new one, and a job that stops before it changes nothing.
Old versions stay and may be removed once no one reads them. One writer at a time is assumed.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

from reviewlake.session import file_system


def _marks(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    files, folder = file_system(spark, posixpath.join(root, "current"))
    if not files.exists(folder):
        return []
    names = [status.getPath().getName().split(".") for status in files.listStatus(folder)]
    return sorted((int(number), version) for number, version in names)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the version that counts; None before the first."""
    marks = _marks(spark, root)
    return posixpath.join(root, marks[-1][1]) if marks else None


def new_version(root: str) -> str:
    """Folder for a version to be written; nobody reads it before it is published."""
    return posixpath.join(root, uuid.uuid4().hex)


def publish_version(spark: SparkSession, folder: str) -> None:
    """Make a wholly written version the one that counts."""
    root, version = posixpath.split(folder)
    number = max((n for n, _ in _marks(spark, root)), default=0) + 1
    files, mark = file_system(spark, posixpath.join(root, "current", f"{number:09d}.{version}"))
    files.create(mark, False).close()
