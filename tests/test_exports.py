"""Tests for CSV file ingestion. All file content, including malformed lines, is synthetic."""

import gzip
import random
from datetime import timedelta
from pathlib import Path

import pytest

from riskloom.functions.columns import standardize_names
from riskloom.operators.customers import amount_summary, customer_profile
from riskloom.plans import cleaning, exports
from riskloom.schema import PAYMENT_FIELDS
from riskloom.sources.csv_files import read_csv, read_data_dictionary, try_read_csv
from riskloom.sources.export_folder import add_line_numbers, read_export_text
from riskloom.sources.tables import read_table, create_local_table
from tests.made_up_tables import HEADER, START, make_export_line
from tests.support import reference_roc_auc, assert_same_rows, settings


def write_lines(path: Path, lines: list[str], ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    folder = tmp_path / "raw data é"
    lines = ["" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 900)]
    names = ["plain.csv", "day=1/a b+c (1)%20é.CSV", "packed.csv.gz"]
    write_lines(folder / names[0], lines)
    write_lines(folder / names[1], lines, "\r\n")
    write_lines(folder / "notes.txt", lines)
    (folder / names[2]).write_bytes(gzip.compress("\n".join(lines).encode()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert spark.read.text(str(folder / names[0])).rdd.getNumPartitions() > 5
        actual = add_line_numbers(read_export_text(spark, str(folder)))
    # With the config restored, input splits would differ, as they do after executor loss.
    assert_same_rows(
        actual, [(name, *line) for name in names for line in enumerate(lines, 1)]
    )


def test_multipart_export_is_ingested_as_one_file_with_one_header(
    spark, tmp_path, output
):
    write_lines(tmp_path / "raw/day.from-line-1.csv", [HEADER, make_export_line()])
    write_lines(tmp_path / "raw/day.from-line-3.csv", [make_export_line(), "cut,off"])
    loaded = exports.ingest_folder(spark, str(tmp_path / "raw"), output.root)
    assert_same_rows(
        loaded.select("file_name", "line_no"), [("day.csv", 2), ("day.csv", 3)]
    )
    assert output.read("quarantine").first()[:3] == ("day.csv", 4, "cut,off")


def test_profile_folder_reports_bad_input_and_is_idempotent(
    spark, tmp_path, output, caplog
):
    raw_dir = tmp_path / "raw"
    bad_line = make_export_line(amount="x")
    write_lines(
        raw_dir / "a/1.csv",
        [HEADER, make_export_line(), "", bad_line, make_export_line()],
    )
    write_lines(
        raw_dir / "unlisted.csv", [HEADER, make_export_line(customer_id="unlisted")]
    )
    manifest = create_local_table(
        spark, [(1, "a/1.csv"), (2, "2.csv")], "file_id long, file_name string"
    )
    for _ in range(2):
        profile = exports.profile_folder(spark, str(raw_dir), output.root, manifest)
        assert profile.select("customer_id", "frequency").collect() == [("c", 2)]
    assert output.read("quarantine").collect() == [
        (1, 4, bad_line, "bad_value", "amount")
    ]
    assert [row.file_id for row in output.read("missing_files").collect()] == [2]
    assert "1 exports are missing" in caplog.text


def test_audit_logs_each_failed_file(spark, tables, caplog):
    caplog.set_level("WARNING", "riskloom")
    audit = exports.export_load_audit(spark, tables("awkward"))
    assert len(caplog.records) == audit.where("load_status <> 'loaded'").count() > 0


def test_score_folder_resumes_after_interruption(spark, tmp_path, output, monkeypatch):
    rng = random.Random(2)
    lines = [
        make_export_line(
            transaction_id=f"t{customer_idx}-{payment_idx}",
            customer_id=f"c{customer_idx}",
            abs_value=str(rng.randrange(500)),
            transaction_start_time=str(
                START + timedelta(days=last_day - rng.randrange(30))
            ),
        )
        for customer_idx in range(300)
        for last_day, n_payments in [[(60, 2), (300, 4), (300, 25)][customer_idx % 3]]
        for payment_idx in range(n_payments)
    ]
    write_lines(tmp_path / "raw" / "1.csv", [HEADER, *lines, *lines[:50], "cut,off"])
    folders = str(tmp_path / "raw"), output.root

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exports, "train", raise_interrupted)
        exports.score_folder(spark, *folders)
    monkeypatch.setattr(exports, "ingest_folder", raise_interrupted)
    monkeypatch.setattr(exports, "label_profile", raise_interrupted)
    rows = exports.score_folder(spark, *folders).collect()

    assert len(rows) == 300 and len({row.model_name for row in rows}) == 1
    assert {(row.frequency, row.segment, row.is_high_risk) for row in rows} == {
        (25, 0, 0),
        (4, 1, 0),
        (2, 2, 1),
    }
    held_out = [
        (row.probability, row.is_high_risk) for row in rows if row.data_split == "test"
    ]
    assert reference_roc_auc(held_out) >= 0.95
    assert output.read("quarantine").count() == 1


def test_csv_schema_inference_handles_null_tokens_and_quotes(spark, tmp_path):
    lines = [
        "n,x.y,ok,note,none",
        '1,NA,true,"a, ""b""",',
        "NULL,1e3,False, c\\ ,N/A",
        "-3,2,,7",
    ]
    df = read_csv(spark, write_lines(tmp_path / "a.csv", lines))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert df.collect() == [
        (1, None, True, 'a, "b"', None),
        (None, 1000, False, " c\\ ", None),
        (-3, 2, None, "7", None),
    ]


@pytest.mark.parametrize(
    ("lines", "schema"),
    [(None, None), ([], None), (["a,b", "1,2,3"], None), (["a,b", "1,x"], "b long")],
    ids=["absent", "no_header", "too_many_fields", "wrong_type"],
)
def test_try_read_csv_logs_and_returns_none_on_error(
    spark, tmp_path, caplog, lines, schema
):
    if lines is not None:
        write_lines(tmp_path / "a.csv", lines)
    assert try_read_csv(spark, str(tmp_path / "a.csv"), schema) is None
    assert "Cannot load" in caplog.text


def test_rejects_files_with_mismatched_column_order(spark, tmp_path, caplog):
    write_lines(tmp_path / "1.csv", ["customer_id,account_id", "c1,a1"])
    write_lines(tmp_path / "2.csv", ["account_id,customer_id", "a2,c2"])
    assert try_read_csv(spark, str(tmp_path)) is None
    assert "Cannot load" in caplog.text


@pytest.mark.parametrize("record", ['"x\ny",b,c', 'a,"x\ny",c', 'a,b,"x\ny"'])
def test_quoted_newline_requires_multi_line_option(spark, tmp_path, caplog, record):
    path = write_lines(tmp_path / "a.csv", ["a,b,c", record])
    assert try_read_csv(spark, path) is None
    assert "unclosed quote" in caplog.text
    expected = tuple(record.replace('"', "").split(","))
    assert try_read_csv(spark, path, multi_line=True).collect() == [expected]


def test_numeric_ids_are_read_as_strings(spark, tmp_path):
    lines = [
        HEADER,
        make_export_line(customer_id="007"),
        make_export_line(customer_id="7"),
    ]
    write_lines(tmp_path / "payments.csv", lines)
    payments = read_table(spark, str(tmp_path), "payments")
    assert payments.count() == 2
    assert_same_rows(
        customer_profile(payments).select("customer_id"), [("007",), ("7",)]
    )


def test_csv_export_rerun_writes_same_rows_to_new_version(spark, tables, output):
    first, second = (
        cleaning.payments_to_csv(spark, tables("awkward"), output.root) for _ in "12"
    )
    assert_same_rows(first, second)
    assert output.current("payments_csv").endswith("v2")


def test_profiles_csv_with_source_headers_and_string_timestamps(spark, tmp_path):
    header = HEADER.replace("abs_value", "value").title().replace("_", "")
    path = write_lines(tmp_path / "payments.csv", [header, make_export_line()])
    payments = standardize_names(try_read_csv(spark, path))
    assert customer_profile(payments).select("hour_max", "weekday_max").collect() == [
        (10, 1)
    ]
    assert amount_summary(payments).select("total_amount", "trans_hour").collect() == [
        (-12.5, 10)
    ]
    assert dict(read_table(spark, str(tmp_path), "payments").dtypes) == PAYMENT_FIELDS


def test_data_dictionary_preserves_commas_and_non_ascii_characters(spark, tmp_path):
    path = write_lines(
        tmp_path / "d.csv", ["Name,Text", 'channel,"web, app or till"', "id,é �"]
    )
    actual = read_data_dictionary(spark, path).select("field_name", "meaning").collect()
    assert actual == [("channel", "web, app or till"), ("id", "é �")]
