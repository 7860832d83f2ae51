"""Test the class bigram model's clustering and counts, and check its scores against a reference."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    WORDS,
    collect_multiset,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings
from treeframe.llm import exchange
from treeframe.llm.class_lm import (
    DISCOUNT,
    TRANSITION_PRIOR,
    ClassModel,
    score_texts,
    train_class_model,
)
from treeframe.llm.exchange import WordGrid, best_classes, class_gains, log_likelihood
from treeframe.llm.tallies import KeyCounts

# A synthetic language that cycles through three word classes in a fixed order.
WORD_CLASSES = [WORDS[start : start + 20] for start in (0, 20, 40)]


def generate_class_patterned_text(seed, n_words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORD_CLASSES[i % 3]) for i in range(n_words))


def get_word_classes(model, words):
    """Map ``words`` and all vocabulary words to classes, using the suffix for unknown words."""
    suffix_buckets = (
        zlib.crc32(word.encode()[-3:]) % len(model.endings) for word in words
    )
    vocab_classes = {
        term.decode(): class_id for term, _, class_id in model.vocabulary.collect()
    }
    return (
        dict(zip(words, model.endings[list(suffix_buckets)].tolist())) | vocab_classes
    )


def compute_reference_scores(model, train_rows, rows):
    """Yield each row's log10 probability, using the model's classes and recomputed counts."""
    word_counts, bigram_counts = Counter(), Counter()
    word_to_class = get_word_classes(
        model, [word for _, text in rows for word in brute_force.lower_words(text)]
    )
    for _, text in train_rows:
        words = brute_force.lower_words(text)
        class_ids = [0, *map(word_to_class.get, words), 0]
        word_counts.update(words)
        bigram_counts.update(zip(class_ids, class_ids[1:]))
    n_types = Counter(map(word_to_class.get, word_counts))
    class_counts = Counter(prev_class for prev_class, _ in bigram_counts.elements())
    for _, text in rows:
        words = brute_force.lower_words(text)
        class_ids = [0, *map(word_to_class.get, words), 0]
        probs = [
            (bigram_counts[a, b] + TRANSITION_PRIOR)
            / (class_counts[a] + TRANSITION_PRIOR * len(model.pairs))
            for a, b in zip(class_ids, class_ids[1:])
        ]
        for word, class_id in zip(words, class_ids[1:]):
            mass = max(word_counts[word] - DISCOUNT, 0) + (
                DISCOUNT * n_types[class_id] + 1
            ) / (n_types[class_id] + 1)
            probs.append(mass / (class_counts[class_id] + 1))
        yield math.fsum(map(math.log10, probs))


@pytest.fixture(scope="module")
def model(spark):
    docs = create_docs_df(
        spark, [(i, generate_class_patterned_text(i)) for i in range(100)]
    )
    return train_class_model(docs, n_classes=5, n_endings=3)


def test_exchange_clustering_separates_word_classes(model):
    first, second, third = (
        set(map(get_word_classes(model, []).get, group)) for group in WORD_CLASSES
    )
    assert not (first & second or first & third or second & third)


def test_large_vocabulary_with_shared_suffix_is_clustered_by_context(spark):
    groups = [[f"{prefix}{i}ing" for i in range(3_000)] for prefix in "xy"]
    texts = [
        f"{marker} {word} {marker}{marker}"
        for marker, group in zip("ab", groups)
        for word in group
    ]
    model = train_class_model(create_docs_df(spark, list(enumerate(texts * 5))))
    # Many words are reassigned simultaneously, so a few from each group may share a class.
    first, second = (
        Counter(map(get_word_classes(model, []).get, group)) for group in groups
    )
    assert (first & second).total() < 0.05 * 6_000
    assert model.pairs.sum() == 4 * 5 * len(texts)


def test_training_is_independent_of_grid_size_and_collects_few_rows(
    spark, monkeypatch, any_scale
):
    texts = [
        f"{generate_class_patterned_text(i)} rare{i} rare{i} {generate_text(i)}"
        for i in range(60)
    ]
    docs = create_docs_df(spark, enumerate(texts))

    def train(**options):
        model = train_class_model(docs, n_classes=3, n_endings=3, sweeps=2, **options)
        return model.vocabulary, model.endings.tolist(), model.pairs.tolist()

    baseline, collected = train(), []
    for name, value in {
        "TILE_BIGRAMS": 150,
        "BLOCK_WORDS": 25,
        "PAIR_ADDERS": 4,
    }.items():
        monkeypatch.setattr(exchange, name, value)
    for action in ("collect", "toArrow"):

        def spy_on_action(df, original_action=getattr(type(docs), action)):
            collected.append(original_action(df))
            return collected[-1]

        monkeypatch.setattr(type(docs), action, spy_on_action)
    vocabulary, *arrays = train(broadcast_terms=20)
    assert max(map(len, collected)) <= 20
    assert (collect_sorted_rows(vocabulary), *arrays) == (
        collect_sorted_rows(baseline[0]),
        *baseline[1:],
    )


@pytest.mark.parametrize(("n_words", "n_tokens"), [(10**4, 10**6), (10**9, 2 * 10**13)])
def test_tile_stripe_and_block_sizes_stay_bounded_as_corpus_grows(n_words, n_tokens):
    grid = WordGrid.of(n_words, n_tokens)
    assert n_tokens / grid.n_stripes**2 <= exchange.TILE_BIGRAMS
    assert (
        grid.side <= 1.01 * exchange.STRIPE_WORDS
        and grid.block_words <= exchange.BLOCK_WORDS
    )
    assert (
        n_words <= grid.n_stripes * grid.side
        and (grid.n_stripes * grid.side) ** 2 < 2**63
    )


def test_partition_count_does_not_exceed_tile_count(spark):
    word_ids = np.arange(1_000)
    grid = WordGrid.of(len(word_ids), len(word_ids))
    counts_df = spark.createDataFrame(pa.table(grid.tallies(word_ids, word_ids // 7)))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {**no_coalesce_conf, "spark.sql.shuffle.partitions": 20}):
        tiles_df = exchange.store_tiles(counts_df, grid)
    assert tiles_df.rdd.getNumPartitions() == grid.n_stripes**2 < 20
    assert (
        sum(
            KeyCounts.of_rows(batch)[2].sum()
            for batch in tiles_df.toArrow().to_batches()
        )
        == 1_000
    )


def test_unseen_grammatical_text_scores_above_unigram_baseline_and_reversed_text(
    spark, model
):
    text = generate_class_patterned_text("unseen")
    rows = [(1, text), (2, " ".join(reversed(text.split())))]
    fluent_row, reversed_row = sorted(
        score_texts(create_docs_df(spark, rows), model).collect()
    )
    assert fluent_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < fluent_row.base_score < fluent_row.score
    assert fluent_row.perplexity == pytest.approx(20, rel=0.1)


def test_gibberish_has_higher_perplexity_than_text_with_some_oov_words(spark):
    def generate_text_with_rare_words(seed):
        return " ".join(
            f"{generate_class_patterned_text(f'{seed}-{i}', 3)} new{seed}x{i}"
            for i in range(15)
        )

    train_df = create_docs_df(
        spark, [(i, generate_text_with_rare_words(i)) for i in range(60)]
    )
    model = train_class_model(train_df, n_classes=5, n_endings=3, sweeps=2)
    rows = [
        (1, generate_text_with_rare_words("unseen")),
        (2, " ".join(f"qzx{i}" for i in range(60))),
    ]
    rows += [(3, "new0x10"), (4, "old0x10")]
    scored = collect_sorted_rows(
        score_texts(create_docs_df(spark, rows), model), "doc_id", "perplexity"
    )
    fluent, gibberish, seen_once, unseen = (perplexity for _, perplexity in scored)
    assert seen_once < unseen
    assert 10 * fluent < gibberish


def test_next_token_probabilities_sum_to_one_for_each_class(model):
    emission_mass = model.unknown_masses()
    for word_class, n in collect_sorted_rows(model.vocabulary, "word_class", "n"):
        emission_mass[word_class] += n - DISCOUNT + model.unknown_masses()[word_class]
    assert model.transitions() @ (
        emission_mass / model.class_masses()
    ) == pytest.approx(np.ones(6))


def test_save_and_load_preserves_scores(spark, tmp_path, model):
    docs = create_docs_df(spark, [(1, generate_class_patterned_text(1) + " unseen")])
    model.save(spark, str(tmp_path))
    loaded = ClassModel.load(spark, str(tmp_path))
    assert collect_sorted_rows(score_texts(docs, loaded)) == collect_sorted_rows(
        score_texts(docs, model)
    )


def test_assigns_word_to_maximum_likelihood_class():
    rng = np.random.default_rng(4)
    word_ids = np.array([0, *rng.integers(1, 40, 600), 0])
    bigrams = np.zeros((40, 40))
    np.add.at(bigrams, (word_ids[:-1], word_ids[1:]), 1)
    classes = np.array([0, *rng.integers(1, 7, 39)])
    self_loops = bigrams.diagonal()
    membership = np.eye(7)[classes]
    off_diagonal = bigrams - np.diag(self_loops)
    contexts = np.stack(
        [off_diagonal @ membership, off_diagonal.T @ membership], axis=1
    )
    gains = class_gains(
        membership.T @ bigrams @ membership, classes, contexts, self_loops
    )
    assignments = best_classes(np.arange(40), classes, gains)
    for word in range(1, 40):
        candidates = [
            np.eye(7)[np.where(np.arange(40) == word, target, classes)]
            for target in range(1, 7)
        ]
        log_likelihoods = np.array(
            [log_likelihood(m.T @ bigrams @ m) for m in candidates]
        )
        assert np.diff(gains[word, 1:]) == pytest.approx(np.diff(log_likelihoods))
        assert assignments[word] == 1 + log_likelihoods.argmax()


def test_edge_case_scores_match_reference_for_any_join_strategy(spark):
    train_rows = [
        *((i, generate_class_patterned_text(i).upper()) for i in range(20)),
        *EDGE_CASE_DOCS[1:10],
    ]
    rows = [*train_rows[:3], *EDGE_CASE_DOCS, (99, "never seen kalo </s>")]
    docs = with_conflicting_columns(create_docs_df(spark, train_rows))
    model = train_class_model(docs, n_classes=4, min_count=200, n_endings=7, sweeps=2)
    unigrams = brute_force.unigram_scores(train_rows, rows)
    expected = [
        (*row, score)
        for row, score in zip(
            unigrams, compute_reference_scores(model, train_rows, rows)
        )
    ]
    for broadcast_terms in (0, 25):
        scored_df = score_texts(
            with_conflicting_columns(create_docs_df(spark, rows)),
            model,
            broadcast_terms,
        )
        actual = sorted(collect_sorted_rows(scored_df.drop("perplexity")), key=str)
        for actual_row, expected_row in zip(
            actual, sorted(expected, key=str), strict=True
        ):
            assert actual_row[:4] == expected_row[:4] and actual_row[
                4:
            ] == pytest.approx(expected_row[4:], rel=1e-9)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_class_model(create_docs_df(spark, []), n_classes=3, sweeps=1)
    assert not collect_multiset(score_texts(create_docs_df(spark, []), model))
    expected = (1, 3, 0, 0, 0.0, 3 * math.log10(1 / 4), 4.0)
    scored_df = score_texts(create_docs_df(spark, [(1, "two words")]), model)
    assert collect_sorted_rows(scored_df) == [pytest.approx(expected)]
