"""Tests for the corpus pipeline: the output of each stage, including on edge-case rows."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCS, generate_text, with_conflicting_columns
from tests.support import get_physical_plan, create_df
from treeframe.operators.staging import written

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = [(i, generate_text(i, 100)) for i in range(400)]
# Synthetic low-quality documents, duplicates, and documents that share a passage.
LOW_QUALITY_DOCS = [(i, generate_text(i).replace(" ", "### ")) for i in range(400, 460)]
DUPLICATE_DOCS = [(500, CLEAN_DOCS[0][1]), (501, CLEAN_DOCS[1][1].replace("k", "K"))]
SHARED_PASSAGE_DOCS = [(i, f"{generate_text(i, 200)}\n{PASSAGE}") for i in (600, 601)]


def store(spark, data_dir, rows):
    def get_source(doc_id):
        return None if doc_id is None else ("hot", "hot", "hot", "a", "b")[doc_id % 5]

    records = [
        (doc_id, text, None, get_source(doc_id), len(text or "") or None)
        for doc_id, text in rows
    ]
    docs = with_conflicting_columns(create_df(spark, records, COLUMNS))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    label_rows = [
        (doc_id, int(doc_id < 400), None)
        for doc_id, _ in rows[:460]
        if doc_id is not None
    ]
    labels = create_df(
        spark,
        [*label_rows, (None, None, None)],
        "doc_id bigint, quality int, toxic int",
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, in stage order."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    stage_dfs = [
        store(
            spark,
            data_dir,
            [
                *CLEAN_DOCS,
                *LOW_QUALITY_DOCS,
                *DUPLICATE_DOCS,
                *SHARED_PASSAGE_DOCS,
                *EDGE_CASE_DOCS,
            ],
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        result = stage(spark, stage_dfs[-1], data_dir)
        assert get_physical_plan(result).count("EvalPython") <= 1
        stage_dfs.append(written(result))
    return [df.collect() for df in stage_dfs[1:]]


def texts(rows):
    return {(row.doc_id, row.text) for row in rows}


def test_drops_low_quality_docs_and_keeps_clean_docs(results):
    assert texts(results[0]) >= {*CLEAN_DOCS, *DUPLICATE_DOCS, *SHARED_PASSAGE_DOCS}
    assert texts(results[0]).isdisjoint(LOW_QUALITY_DOCS)


def test_document_dedup_keeps_first_occurrence(results):
    assert texts(results[1]) >= {*CLEAN_DOCS, *SHARED_PASSAGE_DOCS}
    assert texts(results[1]).isdisjoint(DUPLICATE_DOCS)
    assert len({brute_force.simhash(row.text) for row in results[1]}) == len(results[1])


def test_passage_dedup_keeps_first_occurrence(results):
    deduplicated_text = SHARED_PASSAGE_DOCS[1][1].removesuffix(PASSAGE)
    assert texts(results[2]) >= {
        *CLEAN_DOCS,
        SHARED_PASSAGE_DOCS[0],
        (601, deduplicated_text),
    }
    assert [row.n_chars for row in results[2] if row.doc_id == 601] == [
        len(deduplicated_text)
    ]


def test_mixing_downsamples_only_dominant_source_by_ten_percent_of_corpus(results):
    before, after = (Counter(row.source for row in rows) for rows in results[2:4])
    assert texts(results[3]) < texts(results[2])
    assert before - after == {"hot": before.total() // 10}


def test_every_mixed_document_is_encoded_losslessly(results):
    assert Counter(row.doc_id for row in results[4]) == Counter(
        row.doc_id for row in results[3]
    )
    sorted_rows = sorted(results[4], key=lambda row: row.position)
    assert [row.position for row in sorted_rows] == list(range(len(sorted_rows)))
    assert {row.source for row in sorted_rows[:48]} >= {"hot", "a", "b"}
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in results[4])


def test_encoding_stage_handles_unfiltered_edge_cases(spark, tmp_path):
    docs = store(spark, tmp_path, CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS)
    encoded = corpus_pipeline.encode_tokens(spark, docs, str(tmp_path))
    edge_case_rows = encoded.filter("doc_id IN (-9, -8, -2)").collect()
    assert (
        sorted(bool(row.ids) for row in edge_case_rows if row.lossless)
        == [False] * 2 + [True] * 3
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_one_of_near_copies, 9),
        (corpus_pipeline.cut_repeated_passages, len(EDGE_CASE_DOCS) - 1),
        (corpus_pipeline.mix_to_weights, len(EDGE_CASE_DOCS) - 1),
    ],
)
def test_intermediate_stages_handle_unfiltered_edge_cases(spark, tmp_path, stage, kept):
    docs = store(spark, tmp_path, EDGE_CASE_DOCS)
    result = written(stage(spark, docs, str(tmp_path)))
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert len(rows) == kept and texts(rows) <= set(EDGE_CASE_DOCS)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    store(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
