"""Tests for the CLI and job output storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom import cli
from riskloom.plans import exploration
from riskloom.sources.storage import OutputFolder, StoragePath, get_shared_folder


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.find_jobs()) <= set(capsys.readouterr().out.split())


def test_cli_passes_typed_options_to_job(spark, tables, tmp_path):
    job_args = ["rfm_cluster_count_sweep", tables("awkward")]
    result_dir = str(tmp_path / "result")
    cli.main([*job_args, "--ks", "2", "4", "--result-dir", result_dir])
    assert spark.read.parquet(result_dir).count() == 6


def test_strict_flag_enables_strict_parsing(tables):
    with pytest.raises(Exception, match="Malformed time"):
        cli.main(["standardize_ledger_dates", tables("awkward"), "--strict"])


@pytest.mark.parametrize("table", ["prediction_log", "field_definitions", "model_runs"])
def test_exploration_supports_any_table(spark, tables, tmp_path, table):
    summary = exploration.exploration_report(
        spark, tables("awkward"), str(tmp_path), table
    )
    assert summary.count() == summary.first().n_fields
    expected_dirs = {
        "summary",
        "columns_with_missing",
        "histograms",
        "top_values",
        "correlations",
    }
    assert expected_dirs <= {path.name for path in tmp_path.iterdir()}
    for job_name in (
        "approx_quantiles",
        "approx_distinct_counts",
        "approx_frequent_values",
    ):
        getattr(exploration, job_name)(spark, tables("awkward"), table).collect()


def test_output_defaults_to_unique_folder_on_shared_storage(spark):
    first_root = OutputFolder(spark).root
    second_root = OutputFolder(spark).root
    assert first_root != second_root and first_root.startswith(get_shared_folder(spark))


def test_overwrite_is_atomic_and_preserves_existing_files(spark, output):
    unrelated_file = Path(output.path("ids/notes.txt"))
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not the job's")
    first_df = output.write("ids", spark.range(3))
    with pytest.raises(Exception, match="lost"):
        output.write(
            "ids", spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) id")
        )
    assert output.read("ids").count() == 3
    output.write("ids", spark.range(5))
    assert (output.read("ids").count(), first_df.count(), unrelated_file.exists()) == (
        5,
        3,
        True,
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    commit_file = StoragePath(spark, str(tmp_path / "note.json"))
    commit_file.write_json({"text": "é"})
    with pytest.raises(FileExistsError):
        commit_file.write_json({})
    assert commit_file.read_json() == {"text": "é"}
