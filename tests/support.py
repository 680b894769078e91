"""Result comparison helpers and pure-Python reference implementations of the text cleaning rules."""

import csv
import io
import math
import os
import re
import unicodedata
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from casebook.functions.text import MISSING_TOKENS
from casebook.plans import sql
from casebook.plans.inputs import SCHEMAS
from casebook.register.schema import INTEGER_COLUMNS
from casebook.sources.catalog import Database, ensure_database
from casebook.sources.workspace import unique_name


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def reopen_database(database: Database) -> Database:
    """Open the same location under a new name to simulate a fresh session that has only the files."""
    name = unique_name("reopened")
    return ensure_database(
        database.spark, name, database.location, database.file_format
    )


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def write_table(path: Path, table: str, records: Iterable[dict]) -> None:
    """Write records to Parquet using an input table's schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table])), path
    )


def write_data_dir(folder: Path, **tables: Iterable[dict]) -> str:
    for table, records in tables.items():
        write_table(folder / f"{table}.parquet", table, records)
    return str(folder)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    result: DataFrame | Sequence[tuple], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual_rows = sorted(
        rows(result) if isinstance(result, DataFrame) else result, key=sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_reference_sql(job: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql.build_statement(job)))


def assert_matches_sql(result: DataFrame, job: str, data_dir: str) -> None:
    expected = run_reference_sql(job, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, rows(expected))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def cleaned(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(
        c
        for c in decomposed
        if c.isascii() and (c.isalnum() or c.isspace() or c == "_")
    )


def present(text: str | None) -> str | None:
    return None if text in MISSING_TOKENS else text


def cast_cell(column: str, cell: str | None) -> str | int | date | None:
    """Clean and cast a raw cell to the value the loader is expected to store."""
    if present(cell) is None:
        return None
    if column in INTEGER_COLUMNS:
        int_match = re.fullmatch(r" *([+-]?[0-9]+)(\.0+)? *", cell)
        return (
            int(int_match[1])
            if int_match and -(2**31) <= int(int_match[1]) < 2**31
            else None
        )
    text = cleaned(cell)
    if not column.startswith("dt_"):
        return text
    if not re.fullmatch("[0-9]{8}", text):
        return None
    try:
        return date(int(text[4:]), int(text[2:4]), int(text[:2]))
    except ValueError:
        return None


def parse_item_set(cell: str | None) -> frozenset[str]:
    items = (present(cell) or "").split(";")
    names = (cleaned(re.sub("^ *[0-9]+:", "", item)).strip().lower() for item in items)
    return frozenset(filter(None, names))


def is_corrupt_key(key: str | None) -> bool:
    return "BELGIUM" in (cleaned(key) or "")


def make_zip_archive(
    members: dict[str, bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def extract_register_file(payload: bytes | None) -> bytes | None:
    """Return the register file from a ZIP archive, or None if it cannot be read."""
    try:
        return zipfile.ZipFile(io.BytesIO(payload or b"")).read("registro.csv")
    except Exception:
        return None


def parse_delimited_file(content: bytes | None) -> tuple[list[str], list[list[str]]]:
    """Parse a pipe-delimited file into its header and records using Python's CSV reader."""
    text = io.StringIO((content or b"").decode("latin-1"), newline="")
    header, *records = [
        record for record in csv.reader(text, delimiter="|") if record
    ] or [[]]
    return header, records


def record_to_dict(header: list[str], record: list[str]) -> dict[str, str]:
    return dict(reversed(list(zip(header, record))))
