"""Directory and file operations on the file system Spark is configured to use."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import urlsplit, urlunsplit
from uuid import uuid4

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. File system errors propagate, so they are not mistaken for missing data."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ()) > 0


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_listing_digests(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Map the name of each folder matching ``pattern`` to a digest of its file names."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    hash_code = spark._jvm.org.apache.commons.lang3.ArrayUtils.hashCode
    digests = {}
    for status in fs.globStatus(hadoop_path) or ():
        files = fs.listStatus(folder := status.getPath())
        digests[folder.getName()] = f"{len(files)}:{hash_code(files)}"
    return digests


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder at ``path`` that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    make_folder(spark, path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` and delete it when the ``with`` block exits."""
    path = f"{parent}/{label}-{uuid4().hex}"
    make_temporary_folder(spark, path)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    target_path = spark._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_task_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, for use with :func:`resolve_arrow_path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve ``uri`` to an Arrow file system and path, for Python code running in a Spark task."""
    parts = urlsplit(uri)
    scheme = {"s3a": "s3"}.get(parts.scheme, parts.scheme)
    return arrow_fs.FileSystem.from_uri(urlunsplit(parts._replace(scheme=scheme)))
