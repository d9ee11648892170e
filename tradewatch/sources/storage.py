"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STREAM_LOG = "_spark_metadata"


def generate_unique_name(prefix: str) -> str:
    """Return a file name that starts with `prefix` and is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file rather than a directory or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or a directory's listing, in epoch milliseconds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def is_stream_output(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has a streaming metadata log. If so, Spark reads only logged files."""
    return exists(spark, f"{path}/{STREAM_LOG}")


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def validate_no_path_overlap(spark: SparkSession, output: str, *others: str) -> None:
    """Raise if `output` equals, contains or is inside any of `others`, making overwrites unsafe."""
    output_prefix = qualify_path(spark, output).rstrip("/") + "/"
    for other in others:
        other_prefix = qualify_path(spark, other).rstrip("/") + "/"
        if other_prefix.startswith(output_prefix) or output_prefix.startswith(
            other_prefix
        ):
            raise ValueError(f"{output} and {other} must not contain each other.")


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob `pattern`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def list_glob_matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names that match a glob `pattern`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def set_mtimes_in_task_order(spark: SparkSession, folder: str) -> None:
    """Set part file modification times in task order, since streams read the oldest file first."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    files = [
        (status.getPath().getName(), status) for status in fs.listStatus(hadoop_path)
    ]
    parts = sorted(
        (int(n.split("-")[1]), n, file) for n, file in files if n.startswith("part-")
    )
    min_mtime = min((file.getModificationTime() for *_, file in parts), default=0)
    for mtime, (*_, file) in enumerate(parts, min_mtime):
        fs.setTimes(file.getPath(), mtime, -1)


def find_next_sequence_number(
    spark: SparkSession, path_of: Callable[[int], str]
) -> int:
    """Return the first unused sequence number, assuming paths are numbered from 0 without gaps.

    Uses exponential search, so a million entries take 40 existence checks and no listing.
    """
    upper_bound = 1
    while exists(spark, path_of(upper_bound - 1)):
        upper_bound *= 2
    candidates = range(upper_bound // 2, upper_bound - 1)
    return candidates.start + bisect_left(
        candidates, True, key=lambda n: not exists(spark, path_of(n))
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, path: str) -> None:
    """Rename a file or directory to `path`, raising if the destination already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], hadoop_path
    ):
        raise FileExistsError(f"Another writer has created {path}.")


def _make_temp_path(path: str) -> str:
    """Return a unique sibling of `path` that Spark's readers ignore."""
    return f"{path.rpartition('/')[0]}/{generate_unique_name('_draft')}"


def publish_text(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    temp_path = _make_temp_path(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_directory_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call `write` on a temporary path, then rename it to `path`. Do nothing if `path` exists."""
    if not exists(spark, path):
        temp_path = _make_temp_path(path)
        write(temp_path)
        move(spark, temp_path, path)


def get_or_create_json(spark: SparkSession, path: str, decide: Callable[[], object]):
    """Return the JSON value at `path`, first saving the result of `decide` if it is missing."""
    if not exists(spark, path):
        publish_text(spark, path, json.dumps(decide()))
    return json.loads(read_text(spark, path))


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory in `parent` and delete it when the context exits."""
    path = f"{parent}/{generate_unique_name('scratch')}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
