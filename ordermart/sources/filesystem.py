"""Helpers for small files and directory listings on any Hadoop-compatible filesystem."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    fs, path = resolve(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve(spark, location)
    return fs.exists(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def is_splittable(spark: SparkSession, suffix: str) -> bool:
    """Return whether a text file with this suffix is splittable. Most compression codecs are not."""
    hadoop = spark._jvm.org.apache.hadoop
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(
        hadoop.fs.Path(f"file{suffix}")
    )
    return (
        codec is None
        or hadoop.io.compress.SplittableCompressionCodec._java_lang_class.isInstance(
            codec
        )
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    (fs, source_path), (_, target_path) = resolve(spark, source), resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing one."""
    fs, path = resolve(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
