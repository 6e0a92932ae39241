"""Tests for the corpus jobs and pipeline on external, edge-case and empty datasets."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from riskloom.cli import find_jobs
from riskloom.llm import jobs, jobs_sql
from riskloom.llm.labels import in_fold
from riskloom.sources.tables import read_table
from tests.llm.made_up_corpus import awkward_tables, write_corpus
from tests.llm.test_tokens import BYTES, WORDS, whole_text_encoder
from tests.support import assert_same_rows, physical_plan, run_sql, stored_plans

JOBS = find_jobs([jobs.__name__])

PARTIAL_REFERENCE_SQL = {
    "near_duplicate_classes": jobs_sql.NEAR_DUPLICATE_CLASSES,
    "quality_verdicts": jobs_sql.BASE_QUALITY_COUNTS,
    "license_findings": jobs_sql.BASE_LICENSE_PHRASES,
}


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def assert_matches_partial_sql(name: str, result, folder: str) -> None:
    columns, expected = run_sql(PARTIAL_REFERENCE_SQL[name], folder)
    assert result.dtypes[: len(columns)] == columns
    assert_same_rows(result.select(result.columns[: len(columns)]), expected)


@pytest.mark.parametrize("corpus", ["awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_one_result_per_input_row(spark, corpora, name, corpus):
    with stored_plans(spark) as plans:
        result = JOBS[name](spark, corpora(corpus))
    rows = [
        row for row in result.collect() if name != "packed_sequences" or not row.start
    ]
    docs = read_table(spark, corpora(corpus), "documents")
    assert_same_rows([row[:1] for row in rows], docs.select("doc_id"))
    assert not any("mine" in tuple(row) for row in rows)
    assert all(0 <= row.asDict().get("score", 0) <= 1 for row in rows)
    for plan in [*plans, physical_plan(result)]:
        assert not any(
            node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
        )
    if name in PARTIAL_REFERENCE_SQL:
        assert_matches_partial_sql(name, result, corpora(corpus))


@pytest.mark.parametrize("name", PARTIAL_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, corpora, name):
    assert_matches_partial_sql(
        name, JOBS[name](spark, corpora("sf0.001")), corpora("sf0.001")
    )


def test_checksums_match_reference_tokenizer(spark, corpora):
    folder = corpora("sf0.001")
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    offset, expected = 0, []
    for doc_id in sorted(texts):
        token_ids = [*whole_text_encoder(BYTES)(texts[doc_id]), 2]
        expected.append((doc_id, offset, len(token_ids), checksum(token_ids)))
        offset += len(token_ids)
    assert_same_rows(jobs.token_files(spark, folder), expected)
    token_ids = {
        doc_id: [*whole_text_encoder(WORDS)(text), 1] for doc_id, text in texts.items()
    }
    for row in jobs.packed_sequences(spark, folder).collect():
        assert row.ids_crc32 == checksum(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )


@pytest.mark.parametrize(
    ("job", "table", "is_right", "least"),
    [
        (jobs.toxicity_scores, "labels", "predicted = toxic", 0.93),
        (jobs.quality_scores, "labels", "predicted = quality", 0.95),
        (jobs.document_languages, "documents", "lang_pred = lang", 0.98),
    ],
)
def test_held_out_accuracy(spark, corpora, job, table, is_right, least):
    held_out = job(spark, corpora("sf0.01")).where("held_out")
    labelled = held_out.join(read_table(spark, corpora("sf0.01"), table), "doc_id")
    assert labelled.selectExpr(f"avg(int({is_right}))").first()[0] >= least


@pytest.mark.parametrize(
    ("job", "fold"),
    [
        (jobs.toxicity_scores, (5, 0)),
        (jobs.quality_scores, (4, 2)),
        (jobs.document_languages, (4, 2)),
    ],
)
def test_held_out_labels_do_not_affect_predictions(spark, corpora, tmp_path, job, fold):
    held_out_ids = {
        n for n in range(100) if zlib.crc32(str(n).encode()) % fold[0] == fold[1]
    }
    assert {
        r[0] for r in spark.range(100).toDF("doc_id").where(in_fold(*fold)).collect()
    } == held_out_ids
    tables = awkward_tables()
    tables["labels"] = [
        (r[0], 0, 1) if r[0] in held_out_ids else r for r in tables["labels"]
    ]
    tables["documents"] = [
        (*r[:2], "es", "other", r[4]) if r[0] in held_out_ids else r
        for r in tables["documents"]
    ]
    assert_same_rows(
        job(spark, write_corpus(tmp_path, tables)), job(spark, corpora("awkward"))
    )


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, corpora, output):
    sequences = corpus_pipeline.run(spark, corpora("awkward"), output.root)
    docs, dropped_ids = read_table(spark, corpora("awkward"), "documents"), []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = output.read(name)
        assert (
            stage_output.dtypes == docs.dtypes
            and stage_output.exceptAll(docs).isEmpty()
        )
        dropped_ids.append(
            {row.doc_id for row in docs.exceptAll(stage_output).collect()}
        )
        docs = stage_output
    low_quality_ids, unknown_lang_ids, duplicate_ids, contaminated_ids = dropped_ids
    assert low_quality_ids == {*range(12), *range(60, 72)}
    assert (unknown_lang_ids, duplicate_ids, contaminated_ids) == (
        {-8},
        {42, 44, 50, None},
        {30},
    )
    assert_same_rows(
        sequences.where("start = 0").select("doc_id"), docs.select("doc_id")
    )

    corpus_pipeline.run(spark, corpora("awkward"), output.root)
    assert output.current("packing").endswith("v1")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:-1])
def test_downstream_stage_accepts_raw_documents(spark, corpora, name, stage):
    docs = read_table(spark, corpora("awkward"), "documents")
    output_rows = stage(spark, docs, corpora("awkward")).collect()
    assert set(output_rows) <= set(docs.collect())
    assert sum(not row.text for row in output_rows) == (
        0 if name == "language_id" else 3
    )


def test_pipeline_handles_empty_corpus(spark, corpora):
    assert corpus_pipeline.run(spark, corpora("empty")).isEmpty()


def test_reports_all_leaks_per_document(spark, tmp_path):
    first_item = "a b c d e f"
    second_item = "g h i j k l m"
    texts = [f"x {second_item} y {first_item}", "x y"]
    tables = {
        "documents": [(n, text, None, None, None) for n, text in enumerate(texts)],
        "benchmark": [(1, first_item), (2, second_item)],
    }
    contaminated, clean = sorted(
        jobs.benchmark_leaks(spark, write_corpus(tmp_path, tables)).collect()
    )
    assert contaminated == (
        0,
        True,
        2,
        1,
        1.0,
        9,
        [(1, 9, 6, 1.0, 0), (2, 1, 7, 1.0, 0)],
    )
    assert clean == (1, False, 0, None, None, None, [])
