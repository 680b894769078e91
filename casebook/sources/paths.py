"""Path utilities for any file system the session uses, built on the Hadoop FileSystem API."""

from pyspark.sql import DataFrame, SparkSession


def get_file_system(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    file_system, hadoop_path = get_file_system(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, hadoop_path = get_file_system(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = get_file_system(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = get_file_system(spark, f"{path}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, get_file_system(spark, path)[1]):
        raise OSError(f"Cannot create {path}")


def list_input_paths(files: DataFrame) -> DataFrame:
    """Return the `path` of every input file, including empty files that the scan skips.

    The DataFrame is built from Spark's file index in the JVM; no paths pass through Python.
    """
    spark = files.sparkSession
    to_scala_seq = _java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    string_encoder = _java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    uris = spark._jsparkSession.createDataset(
        to_scala_seq(files._jdf.inputFiles()), string_encoder
    )
    decoded = "url_decode(replace(value, '+', '%2B'))"
    return DataFrame(uris.toDF(), spark).selectExpr(
        f"replace({decoded}, ':///', ':/') AS path"
    )


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
