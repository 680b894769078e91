"""Tests for reading files and archives. The malformed files are synthetic."""

import hashlib
import io
import zipfile
from itertools import pairwise

import pytest
from pyspark.sql.functions import expr, isnotnull, lit, nullif, spark_partition_id

from casebook.plans import loading
from casebook.plans.inputs import read
from casebook.register import intake
from casebook.register.schema import COLUMNS
from casebook.sources import deliveries, unpacking
from casebook.sources.unpacking import Dialect
from tests.support import (
    assert_same_rows,
    record_to_dict,
    parse_delimited_file,
    is_corrupt_key,
    present,
    read_rows,
    rows,
    cast_cell,
    extract_register_file,
    make_zip_archive,
)


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Force a block boundary every two or three records."""
    monkeypatch.setattr(unpacking, "BLOCK_CHARACTERS", 600)


def align_to_columns(header, record):
    return list(map(record_to_dict(header, record).get, COLUMNS))


def make_payload_df(spark, *payloads):
    files = [
        (file_id, f"inbox/{file_id}", payload)
        for file_id, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(
        files, "file_id bigint, source_path string, payload binary"
    )


def test_read_delimited_files_matches_csv_reader(spark, data_dir, tiny_blocks):
    expected = []
    for file in read_rows(data_dir, "register_files"):
        header, records = parse_delimited_file(file["payload"])
        for record in records:
            extra_fields = len(record) - len(header)
            shape = "long" if extra_fields > 0 else "short" if extra_fields else "ok"
            expected.append(
                (
                    file["file_id"],
                    shape,
                    *(x or None for x in align_to_columns(header, record)),
                )
            )
    assert_same_rows(loading.read_delimited_files(spark, data_dir), expected)


def test_archive_records_are_read_or_quarantined(
    spark, data_dir, database, tiny_blocks
):
    expected, expected_quarantine = [], []
    for archive in read_rows(data_dir, "register_archives"):
        content = extract_register_file(archive["payload"])
        source = (archive["archive_id"], archive["source_path"])
        if content is None:
            expected_quarantine.append((*source, None, "unreadable"))
        header, records = parse_delimited_file(content)
        for record_no, record in enumerate(records, start=1):
            if len(record) > len(header):
                expected_quarantine.append((*source, record_no, "overlong"))
            else:
                expected.append(
                    (
                        archive["archive_id"],
                        *map(present, align_to_columns(header, record)),
                    )
                )
    assert_same_rows(
        loading.read_archived_register(spark, data_dir, database), expected
    )
    quarantine_df = database.read_table(intake.QUARANTINE)
    assert_same_rows(
        quarantine_df.filter("detail != ''").drop("detail"), expected_quarantine
    )


def test_repairs_split_records_across_block_boundaries(spark, data_dir, tiny_blocks):
    expected = []
    for file in read_rows(data_dir, "register_files"):
        header, records = parse_delimited_file(file["payload"])
        for head, tail in pairwise(records):
            field_count_matches = len(head) + len(tail) == len(header) + 1
            if (
                field_count_matches
                and is_corrupt_key(tail[0])
                and not is_corrupt_key(head[0])
            ):
                repaired = align_to_columns(
                    header, [*head[:-1], f"{head[-1]}\n{tail[0]}", *tail[1:]]
                )
                expected.append(
                    (file["file_id"], header[len(head) - 1], *map(present, repaired))
                )
    assert_same_rows(loading.repair_torn_records(spark, data_dir), expected)


def test_scorecard_counts_quality_issues_per_archive(spark, data_dir):
    expected = []
    for archive in read_rows(data_dir, "register_archives"):
        header, records = parse_delimited_file(
            extract_register_file(archive["payload"])
        )
        aligned = [
            align_to_columns(header, record)
            for record in records
            if len(record) <= len(header)
        ]
        valid = [
            (key, cast_cell("dt_notificacao", d))
            for key, d, *_ in aligned
            if not is_corrupt_key(key)
        ]
        dates = [day for _, day in valid if day]
        issue_counts = (
            sum(len(record) < len(header) for record in records),
            len(records) - len(aligned),
            len(aligned) - len(valid),
            sum(present(key) is None for key, _ in valid),
            len(valid) - len(dates),
        )
        date_range = (min(dates, default=None), max(dates, default=None))
        source = (archive["archive_id"], archive["source_path"])
        is_unreadable = extract_register_file(archive["payload"]) is None
        status = "unreadable" if is_unreadable else "read" if records else "empty"
        expected.append(
            (*source, status, len(records), *issue_counts, *date_range, is_unreadable)
        )
    scorecard_df = loading.delivery_scorecard(spark, data_dir)
    assert_same_rows(scorecard_df.withColumn("error", isnotnull("error")), expected)


def test_list_archive_members_covers_every_archive(spark, data_dir):
    expected = []
    for archive in read_rows(data_dir, "register_archives"):
        archive_id, path = archive["archive_id"], archive["source_path"]
        buffer = io.BytesIO(archive["payload"] or b"")
        is_zip = zipfile.is_zipfile(buffer)
        entries = zipfile.ZipFile(buffer).infolist() if is_zip else []
        members = [
            (i, path, e.filename, e.file_size) for i, e in enumerate(entries, start=1)
        ]
        for member in members or [(0, path, None, None)]:
            expected.append((archive_id, *member, is_zip, not is_zip))
    result_df = loading.list_archive_members(spark, data_dir)
    assert_same_rows(
        result_df.withColumn("error", expr("error != '' IS TRUE")), expected
    )


def test_malformed_quoting_does_not_affect_other_records(spark):
    content = b'"a"|b\n5" wide|x"y\n"two\r\n\r\nlines"|""\n""\n'
    content += b'lone\rreturn|1\n"never closed|2\nlast|3'
    records_df = deliveries.read_records(make_payload_df(spark, content), ["a", "b"])
    assert rows(records_df.select("a", "b")) == [
        ('5" wide', 'x"y'),
        ("two\r\n\r\nlines", None),
        (None, None),
        ("lone\rreturn", "1"),
        ('"never closed', "2"),
        ("last", "3"),
    ]


def test_reads_long_quoted_fields_with_custom_dialect(spark):
    text = 'ação "€";\n' * 150_000
    content = f'b;a\n"{text.replace(chr(34), 2 * chr(34))}";1\n'.encode()
    records_df = deliveries.read_records(
        make_payload_df(spark, content), ["a", "b"], None, Dialect(";", "utf8")
    )
    assert rows(records_df.select("a", "b")) == [("1", text)]


def test_large_archive_is_split_across_partitions(spark, tiny_blocks, as_if_large):
    archive = make_zip_archive({"m": b"a\n" + b"record\n" * 20_000})
    records_df = deliveries.read_records(
        make_payload_df(spark, archive), ["a"], member="m"
    )
    partition_sizes = [
        n for _, n in rows(records_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes)
        == records_df.select("record_no").distinct().count()
        == 20_000
    )
    assert max(partition_sizes) < 5000


def test_folder_source_matches_table_source_with_oversized_files(
    spark, data_dirs, tmp_path
):
    input_dir = tmp_path / "in box +100%"
    for table in ("register_archives", "register_files"):
        (input_dir / table).mkdir(parents=True)
        for index, delivery in enumerate(read_rows(data_dirs["odd"], table)):
            (input_dir / table / str(index)).write_bytes(delivery["payload"] or b"")

    def assert_sources_match(table, transform):
        table_df = read(spark, data_dirs["odd"], table)
        folder_df = deliveries.read_folder_deliveries(
            spark, str(input_dir / table), "id", "*", 1000
        )
        assert 0 < folder_df.filter("stored_at IS NOT NULL").count() < folder_df.count()
        assert_same_rows(transform(folder_df), rows(transform(table_df)))

    def parse_records(archives_df):
        return deliveries.read_records(archives_df, COLUMNS, "registro.csv").select(
            "shape", *COLUMNS
        )

    def get_header_drift(files_df):
        return deliveries.header_drift(files_df, COLUMNS).drop(
            "first_received", "last_received"
        )

    def compute_digests(archives_df):
        digest = deliveries.content_digest(archives_df)
        return archives_df.select(nullif(digest, lit(hashlib.sha256().digest())))

    assert_sources_match("register_archives", parse_records)
    assert_sources_match("register_archives", compute_digests)
    assert_sources_match("register_files", get_header_drift)


def test_headers_are_decoded_and_end_at_the_first_line_break(spark):
    files_df = make_payload_df(spark, b"b|a|\xe9\nx", b"b|a|\xe9\r\xe9", b"\na")
    assert_same_rows(
        deliveries.header_drift(
            files_df.withColumn("received_at", lit(0)), ["a", "b", "c"]
        ),
        [
            ("b|a|é", 2, 0, 0, ["c"], ["é"], True),
            ("", 1, 0, 0, ["a", "b", "c"], [""], False),
        ],
    )


def test_reads_delimited_file_with_spark_csv_source(spark, tmp_path):
    path = tmp_path / "register.csv"
    path.write_bytes('a|b\n007|"não|""sim""\nfim"\n\nshort\n1|2|3\n'.encode("latin-1"))
    assert rows(
        deliveries.read_delimited(spark, str(path), Dialect("|", "latin1"))
    ) == [
        ("007", 'não|"sim"\nfim', None),
        ("short", None, "short"),
        ("1", "2", "1|2|3"),
    ]


def test_empty_file_in_folder_has_null_payload(spark, tmp_path):
    (tmp_path / "não + 100% a#b.zip").write_bytes(b"")
    (tmp_path / "não + 100%.zip").write_bytes(b"x")
    folder_df = deliveries.read_folder_deliveries(spark, str(tmp_path), "id")
    assert_same_rows(
        folder_df.select("source_path", "payload"),
        [(f"file:{path}", path.read_bytes() or None) for path in tmp_path.iterdir()],
    )
