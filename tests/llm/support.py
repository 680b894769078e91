"""Helpers and edge-case data for building small test corpora. All texts are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from casebook.sources.local import from_rows

Document = tuple[int | None, str | None]

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "identity",
        "row",
        "kept",
        "score",
        "label",
        "fingerprint",
        "digest",
        "shard",
        "words",
    ),
    *(
        "block",
        "position",
        "content",
        "size",
        "one_stays",
        "token_ids",
        "_shards",
        "a.b`c",
    ),
)

_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def generate_text(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra sé ti vo zu".split()
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


EDGE_CASE_DOCS: list[Document] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\v\f\r "),
    (-4, "one"),
    (-5, "Two WORDS"),
    (-6, "İstanbul ÇA ß ﬁn 日本語 🙂\x00\x1f é <|endoftext|>"),
    (-7, generate_text(7, 200_000)),
    (-8, "x" * 5000),
    *[(-9, generate_text(9, 70))] * 3,
    (-9, generate_text(10, 70)),
    *[(None, generate_text(11, 70))] * 2,
    (None, generate_text(9, 70)),
    (None, None),
    (2**63 - 1, generate_text(12, 70)),
    (-(2**63), generate_text(12, 70)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition documents DataFrame with a map column and conflicting column names."""
    df = from_rows(spark, rows, "doc_id long, text string").repartition(3)
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return df.select(
        create_map(lit("k"), "doc_id").alias("tags"), "text", *extra_columns, "doc_id"
    )


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the three corpus tables to `data_dir` and return its path. Omitted tables are empty."""
    for name, columns in _SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(Path(data_dir) / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
