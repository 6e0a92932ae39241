"""Tests for feature encoding and header validation of CSV exports, using synthetic files."""

import math

import pytest

from riskloom.features.preprocessors import mixed_preprocessor
from riskloom.plans import exports
from tests.made_up_tables import HEADER, make_export_line, write_table
from tests.support import assert_same_rows
from tests.test_exports import write_lines

FEATURES_BY_ENCODING = {
    "scaled": ["amount"],
    "weighted": ["provider_id"],
    "one_hot": ["channel_id"],
}


def write_export_dataset(path, *records: tuple[str, str, str, str]) -> str:
    columns = ("amount", "provider_id", "channel_id", "fraud_result")
    path.mkdir()
    write_lines(
        path / "a.csv",
        [HEADER, *(make_export_line(**dict(zip(columns, r))) for r in records)],
    )
    return str(path)


def test_saved_preprocessor_encodes_new_files(spark, tmp_path, output):
    records = [
        ("1", "p", "web", "0"),
        ("3", "q", "till", "1"),
        ("junk", "q", "app", "1"),
    ]
    first_df = exports.encode_folder(
        spark,
        write_export_dataset(tmp_path / "a", *records),
        output.root,
        **FEATURES_BY_ENCODING
    )
    woe = math.log(3)
    assert_same_rows(
        first_df, [("a.csv", 2, -1.0, woe, 1, 0), ("a.csv", 3, 1.0, -woe, 0, 1)]
    )
    assert_same_rows(
        output.read("slot_names"), [(0, "channel_id_till"), (1, "channel_id_web")]
    )
    assert output.read("quarantine").first().line_no == 4

    new_dir = write_export_dataset(
        tmp_path / "b", ("5", "p", "app", "1"), ("NA", "new", "NA", "NA")
    )
    second_df = exports.encode_folder(
        spark,
        new_dir,
        model_path=output.current("preprocessor"),
        **FEATURES_BY_ENCODING
    )
    assert_same_rows(
        second_df, [("a.csv", 2, 3.0, woe, None, 1), ("a.csv", 3, 0.0, 0.0, 0, None)]
    )


def test_rejects_column_with_multiple_encodings():
    with pytest.raises(ValueError, match="channel_id"):
        mixed_preprocessor(["amount"], ["channel_id"], ["channel_id"], "fraud_result")


def test_validates_headers_against_data_dictionary(spark, tmp_path):
    entries = [
        "Spalte,Bedeutung",
        'a,"Größe, ""netto"""',
        "a,later",
        'b,""',
        ",nameless",
    ]
    write_lines(tmp_path / "field_definitions.csv", entries)
    lines = [(1, 1, 'B,,"a",a'), (1, 2, "x"), (1, 3, ""), (2, 1, 'a,"b'), (3, 2, "a,b")]
    columns = ("file_id", "line_no", "raw_line")
    write_table(tmp_path, "export_lines", [dict(zip(columns, line)) for line in lines])
    description = 'Größe, "netto"'
    expected = [
        (1, "B", "undocumented", 1, None, 1),
        (1, "a", "documented", 3, description, 1),
        (1, "b", "absent", None, None, 1),
        (2, "a", "absent", None, description, 0),
        (2, "b", "absent", None, None, 0),
        (3, "a", "absent", None, description, 1),
        (3, "b", "absent", None, None, 1),
    ]
    assert_same_rows(exports.exports_against_dictionary(spark, str(tmp_path)), expected)
