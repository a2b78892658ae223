"""File operations that Spark's readers and writers lack, for any file system the session supports."""

import re
import uuid
from collections.abc import Callable

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path` under the session's Hadoop configuration."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def find_first_existing_path(spark: SparkSession, *paths: str) -> str:
    """Return the first path that exists. Missing paths are skipped; any other error propagates."""
    for path in paths:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"None of these locations exists: {', '.join(paths)}")


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raise FileExistsError if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def _arrow_location(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def read_range(path: str, start: int, size: int) -> bytes:
    """Read a byte range from a file listed by Spark.

    Intended for use inside tasks, since Spark's readers cannot fetch a range per row. Arrow accesses the file with the
    executor's own credentials.
    """
    scheme, authority, file_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    fs, root = _arrow_location(f"{scheme}://{authority}/")
    with fs.open_input_file(root.rstrip("/") + file_path) as file:
        data = file.read_at(size, start)
    if len(data) < size:
        raise EOFError(f"{path} has become shorter since it was listed.")
    return data


def make_task_writer(folder_uri: str) -> Callable[[str, bytes], None]:
    """Return a function for tasks to write raw bytes to a named file in a folder, which Spark's writers cannot do.

    Writes are atomic and skip existing files, so retried and speculative tasks are safe.
    Arrow accesses the folder with the executor's own credentials.
    """
    fs, folder = _arrow_location(folder_uri)
    fs.create_dir(folder)

    def write_file(name: str, content: bytes) -> None:
        if fs.get_file_info(f"{folder}/{name}").is_file:
            return
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        fs.move(temp_path, f"{folder}/{name}")

    return write_file
