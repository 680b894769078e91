"""Jobs that run the corpus operators on a directory of tables with production parameters.

The directory contains `documents.parquet` (`doc_id`, `text`), `labels.parquet` (`doc_id`,
`quality`, `toxic`) and `benchmark.parquet` (`item_id`, `text`). Where an operator returns full
texts or lists of ids, its job returns their SHA-256 so that runs can be compared.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from casebook.llm import (
    byte_bpe,
    corpus,
    cross_entropy,
    decontamination,
    exact_dedup,
    licenses,
    personal_data,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from casebook.plans.inputs import read, read_tables

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def load_tokenizer(folder: str | None = None) -> byte_bpe.Tokenizer:
    """Load the multilingual tokenizer from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return byte_bpe.Tokenizer.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels must not be used for training."""
    return expr("crc32(cast(string(doc_id) AS binary)) % 5 <=> 0")


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents outside the holdout split."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    return toxicity.fit(docs, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, relative to the corpus."""
    high_quality_df = read(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~is_held_out()
    )
    return cross_entropy.score_documents(
        read(spark, data_dir, "documents"), high_quality_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag the held-out rows for unbiased evaluation."""
    docs = read(spark, data_dir, "documents")
    scored_df = toxicity.score_documents(docs, fit_toxicity(spark, data_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end` and count the regex matches by type.

    The tagger that supplements the regexes is trained on their matches in the same documents.
    """
    docs = read(spark, data_dir, "documents")
    model = personal_data.fit(personal_data.label_by_patterns(docs))
    spans_df = personal_data.find_personal_data(docs, model)
    format_spans_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return spans_df.selectExpr(
        "*", "filter(spans, s -> s.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in personal_data.PII_TYPES
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document to count its tokens and show the round trip is lossless."""
    docs = read(spark, data_dir, "documents")
    tokenizer = load_tokenizer(tokenizer_dir)
    return byte_bpe.encode_and_decode(docs, tokenizer).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes of three-word shingles are within Hamming distance 2."""
    groups_df = simhash.find_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups_df.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact duplicate group and which document to keep."""
    docs = read(spark, data_dir, "documents")
    return exact_dedup.find_exact_duplicates(docs, text_sha256=sha2(corpus.text(), 256))


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document to a shard by id, and report its assignment after adding one shard.

    `size` is the row's size in a shard: the byte length of its text plus eight bytes for its id.
    """
    tree = sharding.build_balanced_tree(shards)
    sharded_df = sharding.assign_shards(
        read(spark, data_dir, "documents"),
        tree,
        size=octet_length(corpus.text()).cast("long") + 8,
        text_crc32=crc32(corpus.text().cast("binary")),
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(col("doc_id"), sharding.add_shard(tree)).alias(
            "grown_shard"
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items found in each document, to prevent test set contamination."""
    return decontamination.flag_contaminated(
        *read_tables(spark, data_dir, "documents", "benchmark")
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, with the span and coverage of each match."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduplicated_df = substring_dedup.remove_duplicate_passages(
        read(spark, data_dir, "documents"), window=50
    )
    # Collapse whitespace; the pattern skips single spaces, which need no replacement.
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduplicated_df.withColumn("kept_sha256", sha2(normalized_text, 256)).drop(
        "text"
    )
