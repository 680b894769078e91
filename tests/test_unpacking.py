"""Properties of the in-task reader, on generated files and damage. All content is made up."""

import csv
import io
import zipfile
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casebook.sources import unpacking
from casebook.sources.unpacking import Dialect, StorageError, block_rows, directory_rows
from tests.support import extract_register_file, make_zip_archive

RECORDS = st.lists(
    st.lists(st.text('a é|"\n\r', max_size=5), min_size=1, max_size=4), max_size=6
)
COMPRESSION_METHODS = [
    zipfile.ZIP_STORED,
    zipfile.ZIP_DEFLATED,
    zipfile.ZIP_BZIP2,
    zipfile.ZIP_LZMA,
]


def split_into_blocks(text: str, block_characters: int) -> list[str]:
    with patch.multiple(unpacking, BLOCK_CHARACTERS=block_characters, KEPT_BLOCKS=3):
        blocks = block_rows(text.encode("latin-1"), None, None, ["a"], Dialect())
        return [record for block in blocks for record in block["records"]]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(RECORDS, st.integers(1, 99))
def test_files_are_cut_exactly_between_records(records, block_characters):
    text = io.StringIO()
    csv.writer(text, delimiter="|").writerows([["a"], *records])
    found = split_into_blocks(text.getvalue(), block_characters)
    assert [next(csv.reader([record], delimiter="|")) for record in found] == records

    unclosed = ['1|"never closed', 'a "" b|2', '""|3', "last"]
    assert (
        split_into_blocks(text.getvalue() + "\n".join(unclosed), block_characters)
        == found + unclosed
    )


def test_an_unclosed_quote_costs_none_of_any_number_of_records():
    records = ['"open|0', *(f"{number}|x" for number in range(150_000))]
    assert split_into_blocks("\n".join(["a|b", *records]), 50_000) == records


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.sampled_from(COMPRESSION_METHODS),
    st.dictionaries(st.integers(0, 999), st.integers(0, 255), max_size=3),
)
def test_a_damaged_archive_gives_all_its_records_or_only_an_error(method, damage):
    payload = bytearray(
        make_zip_archive({"registro.csv": b"a|b\n" + b'1|"x\ny"\n' * 20}, method)
    )
    for place, byte in damage.items():
        payload[place % len(payload)] = byte
    (row,) = block_rows(bytes(payload), None, "registro.csv", ["a"], Dialect())
    if extract_register_file(bytes(payload)) is None:
        assert row.keys() == {"error"}
    else:
        assert len(row["records"]) == 20
    assert list(directory_rows(bytes(payload), None))


@pytest.mark.parametrize("method", COMPRESSION_METHODS)
def test_damage_is_told_alike_in_a_row_and_in_storage(tmp_path, method):
    sound = make_zip_archive(
        {"registro.csv": b"a\n" + "\n".join(map(str, range(999))).encode()}, method
    )
    middle = len(sound) // 2
    path = tmp_path / "archive.zip"
    lost, garbled = (
        sound[:middle] + filler + sound[middle + 99 :] for filler in (b"", b"?" * 99)
    )
    for payload in (sound, lost, garbled, sound[:-30], b"?"):
        path.write_bytes(payload)
        for source in ((payload, None), (None, f"file:{path}")):
            (row,) = block_rows(*source, "registro.csv", ["a"], Dialect())
            assert ("error" in row) == (payload != sound)


def test_a_failure_of_storage_condemns_no_archive(tmp_path):
    with pytest.raises(StorageError):
        list(
            block_rows(
                None, f"file:{tmp_path}/absent.zip", "registro.csv", ["a"], Dialect()
            )
        )


def test_an_impossible_size_in_the_directory_is_an_error_row():
    payload = io.BytesIO()
    with zipfile.ZipFile(payload, "w") as archive:
        archive.writestr("registro.csv", b"a")
        archive.infolist()[0].file_size = 2**63
    (row,) = directory_rows(payload.getvalue(), None)
    assert not row["opened"] and "size" in row["error"]
