"""Utilities for materializing intermediate results and running independent jobs concurrently."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from casebook.sources.paths import get_file_system, qualified_path

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss.

    Defaults to a folder in the session's warehouse if none is configured. On a cluster, this
    fallback raises an error if the warehouse is a local path.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(f"{warehouse}/casebook_work")
        folder = sc.getCheckpointDir()
    return qualified_path(spark, folder)


def estimate_input_bytes(frame: DataFrame, files_only: bool = False) -> int:
    """Return a DataFrame's input size from plan statistics. Non-file sizes are rough estimates."""
    leaf_seq = frame._jdf.queryExecution().analyzed().collectLeaves()
    leaves = map(leaf_seq.apply, range(leaf_seq.size()))
    sources = (
        leaf
        for leaf in leaves
        if not files_only or leaf.nodeName() == "LogicalRelation"
    )
    return sum(int(leaf.stats().sizeInBytes()) for leaf in sources)


def unique_name(label: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage a wide DataFrame as Parquet for multiple jobs that each read a subset of its columns.

    The data is written to a new temporary folder, which is deleted on exit.
    """
    spark = frame.sparkSession
    folder = f"{get_shared_folder(spark)}/{unique_name('casebook_staged')}"
    frame.write.parquet(folder, mode="errorifexists")
    try:
        yield spark.read.schema(frame.schema).parquet(folder)
    finally:
        file_system, staging_path = get_file_system(spark, folder)
        file_system.delete(staging_path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame until exit. Lost partitions are recomputed from lineage."""
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Waits for all steps to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
