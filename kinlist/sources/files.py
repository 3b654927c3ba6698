"""Hadoop file system helpers for operations that Spark's readers do not expose."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

MAX_CONCURRENT_OPENS = 32


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def read_first_lines(spark: SparkSession, uris: Iterable[str]) -> set[str]:
    """Return the distinct first lines of plain or compressed text files, skipping empty files."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    hadoop, io = jvm.org.apache.hadoop, jvm.java.io
    codec_factory = hadoop.io.compress.CompressionCodecFactory(conf)

    def read_first_line(uri: str) -> str | None:
        path = hadoop.fs.Path(jvm.java.net.URI(uri))
        stream = path.getFileSystem(conf).open(path)
        codec = codec_factory.getCodec(path)
        decoder = io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        with closing(io.BufferedReader(decoder)) as reader:
            return reader.readLine()

    with ThreadPoolExecutor(MAX_CONCURRENT_OPENS) as pool:
        lines = set(pool.map(read_first_line, uris)) - {None}
    return {line.removeprefix("\ufeff") for line in lines}


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
