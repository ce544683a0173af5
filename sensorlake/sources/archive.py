"""Restore a landing folder from an archive table that holds one file per row."""

import posixpath
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sensorlake.sources import folders


def unpack_files(archive: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to ``file_path`` under ``folder``.

    Spark's writers generate their own file names, so tasks write the files directly. Task
    retries are idempotent. File names that Spark cannot read are escaped, and
    :func:`unescape_file_name` restores them.
    """
    root_uri = folders.get_task_uri(archive.sparkSession, folder)

    def write_files(rows: Iterable[Row]) -> None:
        filesystem, root = folders.resolve_arrow_path(root_uri)
        for row in rows:
            path = posixpath.normpath(f"{root}/{row.file_path}")
            if not path.startswith(f"{root}/"):
                raise ValueError(f"{row.file_path!r} points outside the landing folder")
            path = root + _escape_path(path.removeprefix(root))
            filesystem.create_dir(posixpath.dirname(path))
            with filesystem.open_output_stream(path, compression=None) as file:
                file.write(row.content.encode())

    archive.select("file_path", "content").foreachPartition(write_files)


def unescape_file_name(escaped_name: Column) -> Column:
    """Return the original name of a file that :func:`unpack_files` wrote as ``escaped_name``."""
    unprefixed_name = F.regexp_replace(escaped_name, r"\A%00", "")
    return F.regexp_replace(F.regexp_replace(unprefixed_name, "%3A", ":"), "%25", "%")


def _escape_path(path: str) -> str:
    """Escape names that Spark skips (leading ``_`` or ``.``) or Hadoop cannot open (containing ``:``)."""
    return re.sub(r"/(?=[_.])", "/%00", path.replace("%", "%25").replace(":", "%3A"))
