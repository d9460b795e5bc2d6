"""Helpers for small files and directories on any Hadoop-compatible file system."""

import errno
import os
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        location,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, location = _get_filesystem_and_path(spark, path)
    return file_system.exists(location)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if needed and return its fully qualified URI for use on any node."""
    file_system, location = _get_filesystem_and_path(spark, path)
    if not file_system.mkdirs(location):
        raise OSError(f"could not create {path}")
    return file_system.makeQualified(location).toUri().toASCIIString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, location = _get_filesystem_and_path(spark, path)
    stream = file_system.open(location)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file, raising `FileExistsError` if it already exists.

    Exactly one concurrent writer succeeds on mounted file systems and wherever rename never
    overwrites, such as HDFS. On object stores that rename by copying, the last writer may win.
    """
    file_system, location = _get_filesystem_and_path(spark, path)
    if file_system.exists(location):
        raise FileExistsError(path)
    # Spark's readers skip names that start with an underscore.
    temp_path = location.getParent().suffix(f"/_draft-{uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        _publish(file_system, temp_path, location)
    except (OSError, Py4JJavaError) as error:
        if file_system.exists(location):
            raise FileExistsError(path) from error
        raise
    finally:
        file_system.delete(temp_path, False)


def _publish(file_system, draft, location) -> None:
    """Link or rename the temporary file `draft` to `location`, failing if it already exists."""
    if file_system.getUri().getScheme() == "file":
        # Use a hard link because a POSIX rename would overwrite a concurrent writer's file.
        try:
            os.link(
                *(
                    file_system.makeQualified(p).toUri().getPath()
                    for p in (draft, location)
                )
            )
            return
        except OSError as error:
            if error.errno not in (errno.EPERM, errno.ENOTSUP, errno.ENOSYS):
                raise
    if not file_system.rename(draft, location):
        raise OSError(f"could not create {location}")
