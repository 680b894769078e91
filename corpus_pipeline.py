"""Build training tokens from raw documents: filter toxicity, deduplicate, decontaminate, encode.

    spark-submit corpus_pipeline.py /data/tables /data/tokens

Each stage takes the session, the previous stage's output and the input table directory. Every stage
but the last filters rows and leaves all columns unchanged. Null text is treated as empty text,
which is neither toxic nor contaminated. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from casebook.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    queries,
    simhash,
    toxicity,
)
from casebook.plans.inputs import read
from casebook.sources.paths import get_file_system
from casebook.sources.workspace import get_shared_folder, unique_name

# An executor and its Python worker each hold several off-heap copies of an Arrow batch and retain
# that memory across stages. The operators do not need batches larger than this.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels. Without labels, keep all rows."""
    _use_small_batches(spark)
    return toxicity.drop_toxic(docs, queries.fit_toxicity(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Group SimHash fingerprints within Hamming distance 2 and keep each group's lowest-id row."""
    _use_small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. If the benchmark is empty, keep all rows."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return `doc_id`, `token_ids`, `n_tokens` and the decoded text's SHA-256."""
    _use_small_batches(spark)
    return byte_bpe.encode_and_decode(docs, queries.load_tokenizer()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table.

    Each stage's output is written as Parquet to a new directory under the shared folder, so losing
    an executor only reruns tasks of the current stage. That output is deleted once the next stage
    completes. The session config is restored afterwards, even if a stage fails.
    """
    has_custom_batch_limit = spark.conf.get(BATCH_SETTING, None) is not None
    try:
        return _apply_stages(spark, sf_dir)
    finally:
        if not has_custom_batch_limit:
            spark.conf.unset(BATCH_SETTING)


def _apply_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    staging_dir = f"{get_shared_folder(spark)}/{unique_name('corpus')}"
    docs = read(spark, sf_dir, "documents")
    output_path = None
    for name, stage in STAGES:
        previous_path = output_path
        output_path = f"{staging_dir}/{name}"
        stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
        if previous_path:
            file_system, hadoop_path = get_file_system(spark, previous_path)
            file_system.delete(hadoop_path, True)
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    run(session, options.tables).write.parquet(options.output)
