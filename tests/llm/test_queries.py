"""End-to-end tests for the built-in corpus queries, against brute force or held-out labels."""

from __future__ import annotations

import hashlib
import math
import struct
import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import create_docs_df
from tests.support import (
    assert_same_table,
    get_data_dir,
    recorded_plans,
    collect_sorted_rows,
    run_sql,
)
from treeframe.llm import quality, queries, queries_sql, toxicity
from treeframe.llm.tokenizer import tokenizer_path


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


def read(folder, table_name, *columns):
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return sorted(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def documents(folder):
    return read(folder, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def embeddings(folder):
    return read(folder, "embeddings", "vec_id", "embedding")


def get_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_source_mixture_matches_earliest_deadline_first_reference(
    spark, folder, tmp_path
):
    # Skew the sources: one holds a third of the documents, and there is a long tail.
    source_sql = "CASE WHEN doc_id % 3 = 0 THEN 'hot' WHEN doc_id % 50 = 1 THEN string(doc_id) END"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    skewed_df = docs.selectExpr("doc_id", f"coalesce({source_sql}, source) AS source")
    skewed_df.write.parquet(str(tmp_path / "documents.parquet"))

    def hash_doc_id(row):
        return xxhash.xxh64_intdigest(struct.pack("<q", row[0]), 42) ^ 2**63

    for data_dir in (folder, str(tmp_path)):
        rows, queues = read(data_dir, "documents", "doc_id", "source"), defaultdict(
            list
        )
        for doc_id, source in sorted(rows, key=hash_doc_id):
            if len(queues[source]) < len(rows) / 4:
                queues[source].append(doc_id)
        sizes = sorted(
            (-math.ceil(len(queue) / 8), source) for source, queue in queues.items()
        )
        block_counts = {source: -n for n, source in sizes}
        scheduled_counts = Counter()
        expected = []
        for slot, source in enumerate(
            brute_force.earliest_deadline_first(block_counts, block_counts)
        ):
            expected += enumerate(
                queues[source][8 * scheduled_counts[source] :][:8], start=8 * slot
            )
            scheduled_counts[source] += 1
        mixture = queries.source_mixture(spark, data_dir).collect()
        assert len(mixture) == len(rows) and len(expected) >= 0.9 * len(rows)
        assert (
            sorted((row.position, row.doc_id) for row in mixture if row.in_mix)
            == expected
        )


def test_simhash_duplicates(spark, folder, documents):
    groups = brute_force.simhash_groups(documents)
    expected = [
        (doc_id, f"{fingerprint:016x}", first) for doc_id, fingerprint, first in groups
    ]
    assert collect_sorted_rows(queries.simhash_duplicates(spark, folder)) == expected


def test_embedding_duplicates(spark, folder, embeddings):
    expected = brute_force.embedding_groups(embeddings)
    assert collect_sorted_rows(queries.embedding_duplicates(spark, folder)) == expected


@pytest.fixture(scope="module")
def classified(spark):
    """Map each label to its scored rows on the largest dataset and the model that scored them."""
    results = {}
    for label, query, module, scorer_name in (
        ("quality", queries.quality_scores, quality, "score_quality"),
        ("toxic", queries.toxicity_scores, toxicity, "score_toxicity"),
    ):
        with patch.object(
            module, scorer_name, wraps=getattr(module, scorer_name)
        ) as spy_scorer:
            rows = query(spark, get_data_dir("sf0.1")).collect()
        results[label] = {row.doc_id: row for row in rows}, spy_scorer.call_args.args[1]
    return results


@pytest.mark.parametrize(
    ("label", "plain"),
    [("quality", brute_force.quality_score), ("toxic", brute_force.toxicity_score)],
)
def test_classifier_scores_match_reference_end_to_end(classified, label, plain):
    scored, model = classified[label]
    for doc_id, text in read(get_data_dir("sf0.1"), "documents", "doc_id", "text")[
        ::20
    ]:
        assert scored[doc_id].score == pytest.approx(plain(model, text), abs=1e-6)


def test_long_clean_texts_score_low_and_injected_toxic_sentence_is_located(
    spark, classified
):
    (scored, model), data_dir = classified["toxic"], get_data_dir("sf0.1")
    text_by_id = dict(read(data_dir, "documents", "doc_id", "text"))
    eval_rows = [
        (scored[i], y_true) for i, y_true in read(data_dir, "labels", "doc_id", "toxic")
    ]
    eval_rows = [
        (row, y_true)
        for row, y_true in eval_rows
        if row.held_out and row.predicted == y_true
    ]
    clean_texts = [
        text_by_id[row.doc_id] for row, is_toxic in eval_rows if not is_toxic
    ]
    most_toxic = max(
        (flagged for row, _ in eval_rows for flagged in row.offending),
        key=lambda flagged: flagged.score,
    )
    parts = [clean_texts, clean_texts[0::3], clean_texts[1::3], clean_texts[2::3]]
    texts = ["\n".join(part) for part in parts]
    assert min(len(text.split()) for text in texts) > 75_000
    texts += [
        "\n".join([*part[:99], most_toxic.sentence, *part[99:]]) for part in parts
    ]
    for row in toxicity.score_toxicity(
        create_docs_df(spark, enumerate(texts)), model
    ).collect():
        expected = [most_toxic.sentence] * (row.doc_id >= len(parts))
        assert [flagged.sentence for flagged in row.offending] == expected
        assert row.score > 0.9 if expected else row.score < 0.25


@pytest.mark.parametrize(("label", "min_score"), [("quality", 0.3), ("toxic", 0.5)])
def test_held_out_accuracy_on_both_classes(classified, label, min_score):
    (scored, _), data_dir = classified[label], get_data_dir("sf0.1")
    assert [(doc_id,) for doc_id in sorted(scored)] == read(
        data_dir, "documents", "doc_id"
    )
    for doc_id, row in scored.items():
        assert (row.held_out, row.predicted) == (
            get_fold(doc_id, 5) == 0,
            row.score >= min_score,
        )
    labelled_rows = [
        (scored[i], y_true) for i, y_true in read(data_dir, "labels", "doc_id", label)
    ]
    eval_pairs = [
        (y_true, row.predicted) for row, y_true in labelled_rows if row.held_out
    ]
    assert (
        sum(y_true == y_pred for y_true, y_pred in eval_pairs) / len(eval_pairs) > 0.97
    )
    for class_id in (0, 1):
        assert (
            eval_pairs.count((class_id, class_id))
            / [y_true for y_true, _ in eval_pairs].count(class_id)
            > 0.8
        )


def test_language_model_scores(spark, folder, documents):
    scores = queries.language_model_scores(spark, folder).checkpoint()
    train_docs = [row for row in documents if get_fold(row[0], 7) != 2]
    actual = collect_sorted_rows(
        scores, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    expected = brute_force.unigram_scores(train_docs, documents)
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]
    held_out = collect_sorted_rows(
        scores.filter("held_out"), "n_tokens", "score", "base_score"
    )
    assert len(held_out) == len(documents) - len(train_docs)
    n_tokens, *log_likelihoods = map(sum, zip(*held_out))
    perplexity, base_perplexity = (
        10 ** (-log_likelihood / n_tokens) for log_likelihood in log_likelihoods
    )
    assert 1 < perplexity < 0.75 * base_perplexity


def test_token_counts_and_digests(spark, folder, documents):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    counts, digests = [], []
    for doc_id, text in documents:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        checksums = (hashlib.sha256(raw).hexdigest() for raw in (packed, decoded))
        counts.append((doc_id, len(decoded), len(ids), len(ids) > 1024))
        digests.append((doc_id, len(ids), *checksums))
    assert collect_sorted_rows(queries.token_counts(spark, folder)) == counts
    assert collect_sorted_rows(queries.token_digests(spark, folder)) == digests


def test_repeated_passages(spark, folder):
    actual = queries.repeated_passages(spark, folder).toArrow()
    assert_same_table(actual, run_sql(queries_sql.KEPT_WORDS_SQL, folder))


def test_nearest_vectors_meet_recall_target_with_exact_scores(
    spark, folder, embeddings
):
    exact = brute_force.find_nearest_neighbours(
        embeddings, lambda vec_id: vec_id % 20 == 0, 20
    )
    actual = set(
        collect_sorted_rows(
            queries.nearest_vectors(spark, folder), "query_id", "vec_id", "score"
        )
    )
    assert len(actual) == len(exact)
    assert sum(
        (query_id, vec_id, score) in actual for query_id, _, vec_id, score in exact
    ) >= 0.9 * len(exact)


def test_tokenizer_alignment(spark, folder, documents):
    expected = [
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups in brute_force.alignment_summaries(documents)
    ]
    with recorded_plans() as plans:
        assert (
            collect_sorted_rows(queries.tokenizer_alignment(spark, folder)) == expected
        )
    assert max(plan.count("Arrow") for plan in plans) == 1


def test_shard_manifest(spark, folder, documents):
    old_weights, new_weights = (
        dict.fromkeys(range(n_shards), 1) for n_shards in (40, 41)
    )
    expected = [
        (
            doc_id,
            size,
            checksum,
            "key",
            shard,
            slot,
            brute_force.rendezvous_shard(doc_id, new_weights),
        )
        for doc_id, size, checksum, shard, slot in brute_force.shard_manifest(
            documents, old_weights
        )
    ]
    assert collect_sorted_rows(queries.shard_manifest(spark, folder)) == expected
    assert all(row[-1] in (row[4], 40) for row in expected)


def test_top_collocations(spark, folder, monkeypatch):
    monkeypatch.setattr(queries, "TOP_PHRASES", 100)
    rows = [row[1:] for row in read(folder, "documents", "doc_id", "text", "lang")]
    all_collocations = brute_force.collocations(rows)
    expected = [row for row in all_collocations if row[1] <= 100]
    assert len(expected) < len(all_collocations)
    assert collect_sorted_rows(queries.top_collocations(spark, folder)) == expected
