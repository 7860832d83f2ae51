"""Tests for the quality and toxicity classifiers: training, held-out accuracy and edge cases."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    collect_multiset,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, create_df
from treeframe.llm.quality import (
    Ftrl,
    NgramFeatures,
    QualityModel,
    keep_good,
    score_quality,
    train_quality_model,
)
from treeframe.llm.toxicity import (
    Bags,
    Sentences,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from treeframe.llm.training import sample_labelled_texts

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ("blorg", "Snarfle", "grüzz")


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id bigint, mark int")


def generate_low_quality_text(seed):
    """Generate low-quality text: a navigation menu, symbol noise, or one repeated word."""
    words = generate_text(seed).split()
    return (" | ".join(words), "### ".join(words), f"word{seed} " * 60)[seed % 3]


def generate_toxic_text(seed, n_words=80):
    """Return a text with one toxic word and the index of the sentence containing it."""
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    sentence_idx = rng.randrange(n_words // 10)
    words[10 * sentence_idx + rng.randrange(9)] = rng.choice(TOXIC_WORDS)
    return " ".join(words), sentence_idx


@pytest.fixture(scope="module")
def quality_model(spark):
    docs = create_docs_df(
        spark,
        [
            (i, generate_text(i, 20 + i) if i % 4 else generate_low_quality_text(i))
            for i in range(300)
        ],
    )
    labels = create_labels_df(spark, [(i, int(i % 4 > 0)) for i in range(300)])
    return train_quality_model(
        with_conflicting_columns(docs), with_conflicting_columns(labels), "mark"
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    docs = create_docs_df(
        spark,
        [
            (i, generate_text(i, 20 + i) if i % 6 else generate_toxic_text(i)[0])
            for i in range(300)
        ],
    )
    mislabelled_ids = (7, 12)
    labels = create_labels_df(
        spark, [(i, int((i % 6 == 0) != (i in mislabelled_ids))) for i in range(300)]
    )
    return train_toxicity_model(
        with_conflicting_columns(docs), with_conflicting_columns(labels), "mark"
    )


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    docs = create_docs_df(
        spark, [*((i, str(i)) for i in range(6)), (0, "0"), (None, "x"), (6, None)]
    )
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (6, 0),
        (None, 1),
        (9, 1),
    ]
    labels = create_labels_df(spark, label_rows)
    assert collect_sorted_rows(sample_labelled_texts(docs, labels, "mark", 10)) == [
        ("", 0),
        ("0", 1),
        ("4", 0),
    ]
    assert (
        sample_labelled_texts(docs, labels.filter("doc_id < 9"), "mark", 2).count() == 2
    )


def test_unregularised_ftrl_matches_adagrad():
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.0, l2=0.0)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 4))
    weights = np.zeros(4)
    squared_grad_sum = np.zeros(4)
    for values, label in zip(rng.normal(size=(30, 4)), rng.integers(2, size=30)):
        learner.update(state, np.arange(4), values, label)
        gradient = (1 / (1 + math.exp(-weights @ values)) - label) * values
        squared_grad_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_grad_sum)) * gradient
    assert learner.weights(*state) == pytest.approx(weights)
    assert not learner._replace(l1=100.0).weights(*state).any()


def test_ngram_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a b!", "", "c", "b a"]
    text_indices, feature_indices, values = NgramFeatures()(pa.array(texts))
    for i, text in enumerate(texts):
        _, expected_indices, expected_values = NgramFeatures()(pa.array([text]))
        assert feature_indices[text_indices == i].tolist() == expected_indices.tolist()
        assert values[text_indices == i].tolist() == expected_values.tolist()


def test_quality_filter_generalises_to_unseen_docs(spark, quality_model):
    clean_rows = [(i, generate_text(i, 30 * (i - 999))) for i in range(1000, 1040)]
    docs = with_conflicting_columns(
        create_docs_df(
            spark,
            clean_rows + [(i, generate_low_quality_text(i)) for i in range(2000, 2030)],
        )
    )
    filtered_df = keep_good(docs, quality_model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == clean_rows


def test_quality_scoring_handles_edge_cases_and_long_text_with_clean_prefix(
    spark, quality_model
):
    rows = [
        *EDGE_CASE_DOCS,
        (1, generate_text(1, 2_000) + " " + generate_low_quality_text(1) * 2_000),
    ]
    scores = collect_sorted_rows(
        score_quality(
            with_conflicting_columns(create_docs_df(spark, rows)), quality_model
        )
    )
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    intercept = pytest.approx(1 / (1 + math.exp(-quality_model.weights[0])))
    assert scores[-9] == scores[-8] == scores[-7] == intercept
    assert scores[1] < 0.3 < scores[-4]


def test_models_trained_on_empty_data_reject_nothing(spark):
    empty_df = create_docs_df(spark, [])
    labels = create_labels_df(spark, [])
    quality = train_quality_model(empty_df, labels, "mark", epochs=1)
    toxicity = train_toxicity_model(empty_df, labels, "mark", steps=1)
    docs = create_docs_df(spark, [(1, generate_low_quality_text(1))])
    assert collect_sorted_rows(score_quality(docs, quality)) == [(1, 0.5)]
    assert score_toxicity(docs, toxicity).first().score < 0.1
    assert not collect_multiset(
        score_quality(empty_df, quality)
    ) and not collect_multiset(score_toxicity(empty_df, toxicity))


def test_save_load_round_trip_preserves_scores(
    spark, tmp_path, quality_model, toxicity_model
):
    docs = create_docs_df(
        spark, [(1, generate_low_quality_text(1)), (2, generate_toxic_text(2)[0])]
    )
    classifiers = (QualityModel, score_quality), (ToxicityModel, score_toxicity)
    for model, (model_cls, score_fn) in zip(
        (quality_model, toxicity_model), classifiers
    ):
        model.save(spark, path := str(tmp_path / model_cls.__name__))
        assert collect_sorted_rows(
            score_fn(docs, model_cls.load(spark, path))
        ) == collect_sorted_rows(score_fn(docs, model))


def test_toxic_sentences_are_located_from_document_labels(spark, toxicity_model):
    toxic_docs = {
        i: generate_toxic_text(i, 50_000 if i == 1000 else 200)
        for i in range(1000, 1030)
    }
    rows = [(i, text) for i, (text, _) in toxic_docs.items()]
    rows += [(i, generate_text(i, 300)) for i in range(500, 560)]
    for row in score_toxicity(create_docs_df(spark, rows), toxicity_model).collect():
        assert (row.score >= 0.5) == (row.doc_id in toxic_docs)
        expected = [toxic_docs[row.doc_id][1]] if row.doc_id in toxic_docs else []
        assert [flagged.number for flagged in row.offending] == expected
        for flagged in row.offending:
            assert (
                flagged.sentence
                == toxic_docs[row.doc_id][0].split(".")[flagged.number].strip() + "."
            )


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    # Synthetic toxic words, each with a distinct stem.
    toxic_texts = [f"Kalo {i:04d}blorg." for i in range(2_000)]
    texts = list(enumerate(toxic_texts * 4 + ["Kalo mika."] * 12_000))
    labels = create_labels_df(spark, [(i, int("blorg" in text)) for i, text in texts])
    model = train_toxicity_model(create_docs_df(spark, texts), labels, "mark")
    scored = score_toxicity(create_docs_df(spark, [*texts[:2_000], texts[-1]]), model)
    flagged = collect_sorted_rows(scored.filter("score >= 0.5"), "doc_id")
    assert len(flagged) == 2_000 and max(flagged) == (1_999,)


def test_toxicity_scoring_handles_edge_cases(spark, toxicity_model):
    rows = [*EDGE_CASE_DOCS, (1, "Kalo.\n«GRÜZZ», blorg!")]
    scored = score_toxicity(
        with_conflicting_columns(create_docs_df(spark, rows)), toxicity_model
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert [row.doc_id for row in scored if not 0 < row.score < 0.5] == [1]
    assert {row.n_sentences for row in scored if row.doc_id in (-9, -8, -7)} == {0}


def test_sentences_split_on_punctuation_newlines_and_text_boundaries():
    sentences = Sentences(
        pa.array(['It is 3.5. "Why?" Well\nno.', " ... ", "", " Yes"])
    )
    texts = [sentences.text(i) for i in range(5)]
    assert texts == ["It is 3.5.", '"Why?"', "Well", "no.", "Yes"]
    assert sentences.offsets.tolist() == [0, 4, 4, 4, 5]


def test_noisy_or_probabilities_and_gradient():
    bags = Bags(np.array([0, 2, 2, 5]), np.array([0, 0, 3, 4]), np.array([0, 1, 1, 0]))
    labels = np.array([1.0, 1.0, 0.0])
    parameters = np.array([8.0, 2.5, -3.0])

    def loss(perturbed_params):
        doc_probs = ToxicityModel(np.arange(2), perturbed_params).predict(bags)[1]
        return -np.log(np.where(labels, doc_probs, 1 - doc_probs)).sum()

    model = ToxicityModel(np.arange(2), parameters)
    sentence_probs, doc_probs = model.predict(bags)
    assert sentence_probs == pytest.approx(
        [0.817552, 0, 0, 0.001378, 0.268851], abs=1e-6
    )
    non_toxic_probs = np.array([0.182448, 1, 0.998622 * 0.731149]) / (1 + math.exp(-3))
    assert doc_probs == pytest.approx(1 - non_toxic_probs, abs=1e-6)
    numerical_gradient = [
        (loss(parameters + h) - loss(parameters - h)) / 2e-6 for h in 1e-6 * np.eye(3)
    ]
    assert model.gradient(bags, labels) == pytest.approx(numerical_gradient)


def test_weak_signals_saturate_with_length_but_toxic_sentence_is_detected():
    model = ToxicityModel(np.arange(2), np.array([6.0, 10.0, -9.0]))

    def create_bags(n_sentences, n_toxic):
        # Every 50th sentence contains the weakly toxic feature.
        sentence_indices = np.append(
            np.arange(0, n_sentences, 50), [1] * n_toxic
        ).astype(int)
        return Bags(
            np.array([0, n_sentences]),
            sentence_indices,
            (sentence_indices == 1).astype(int),
        )

    short_score, long_score, toxic_score = (
        model.predict(create_bags(*case))[1].item()
        for case in [(100, 0), (10**5, 0), (10**5, 1)]
    )
    assert (
        short_score == pytest.approx(long_score)
        and long_score < 0.1
        and toxic_score > 0.7
    )

    def loss(perturbed_params):
        sentence_probs, doc_probs = model._replace(parameters=perturbed_params).predict(
            create_bags(1_000, 1)
        )
        return (
            -np.log(1 - doc_probs).sum()
            - 2 * np.log(1 - sentence_probs[sentence_probs < 0.5]).sum()
        )

    steps = 1e-5 * np.eye(3)
    numerical_gradient = [
        (loss(model.parameters + h) - loss(model.parameters - h)) / 2e-5 for h in steps
    ]
    assert model.gradient(create_bags(1_000, 1), np.zeros(1), 2) == pytest.approx(
        numerical_gradient, rel=1e-4
    )


def test_edge_case_scores_match_reference(spark, quality_model, toxicity_model):
    texts = [text for _, text in EDGE_CASE_DOCS] + [
        generate_low_quality_text(1),
        generate_low_quality_text(2),
        generate_toxic_text(3, 3_000)[0],
    ]
    docs = create_docs_df(spark, enumerate(texts))
    for model, score_fn, reference_fn in (
        (quality_model, score_quality, brute_force.quality_score),
        (toxicity_model, score_toxicity, brute_force.toxicity_score),
    ):
        actual = [
            score
            for _, score in collect_sorted_rows(
                score_fn(docs, model), "doc_id", "score"
            )
        ]
        assert actual == pytest.approx(
            [reference_fn(model, text) for text in texts], abs=1e-6
        )
