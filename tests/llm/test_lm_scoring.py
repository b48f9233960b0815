import random

import numpy as np
import pytest

from reqgauge.llm.lm_scoring import score_documents, train_language_model
from reqgauge.llm.log_bilinear import LogBilinear
from tests.llm import brute_force
from tests.llm.support import Odd, make_docs_df, collect_sorted_by_id
from tests.support import collect_tuples


def generate_predictable_text(seed, n_words=60):
    """Generate synthetic text in which each word is usually determined by the word two positions earlier."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(12), rng.randrange(12)]
    while len(word_ids) < n_words:
        word_ids.append(
            (word_ids[-2] + 1) % 12 if rng.random() < 0.8 else rng.randrange(12)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def test_probabilities_start_as_unigram_frequencies_and_stay_normalised():
    rng = np.random.default_rng(0)
    counts = 1000 / np.arange(1, 61)
    network = LogBilinear(counts, context=2, dimensions=8, seed=0)

    def predict_distribution(*context):
        return np.exp(
            network.log_probabilities(np.tile(context, (60, 1)), np.arange(60))
        )

    assert predict_distribution(3, 4) == pytest.approx(counts / counts.sum(), rel=1e-4)
    contexts = rng.choice(60, (100_000, 2), p=counts / counts.sum())
    network.train(contexts, contexts[:, 1], rng)

    assert [
        predict_distribution(*context).sum() for context in contexts[:20]
    ] == pytest.approx([1] * 20, rel=1e-4)
    assert predict_distribution(3, 4).argmax() == 4


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    model = train_language_model(
        make_docs_df(spark, [generate_predictable_text(seed) for seed in range(3000)])
    )
    held_out = generate_predictable_text(-5000, 400)
    shuffled = " ".join(random.Random(0).sample(held_out.split(), 400))

    scores_df = score_documents(
        make_docs_df(spark, [held_out, shuffled, held_out.lower()]), model
    )

    (base_score, score), (shuffled_base_score, shuffled_score), lowercase_scores = (
        collect_sorted_by_id(scores_df, "base_score", "score")
    )
    assert shuffled_score < base_score < 0.7 * base_score < score < 0
    assert (shuffled_base_score, *lowercase_scores) == pytest.approx(
        (base_score, base_score, score)
    )


def test_handles_edge_cases_with_join_based_vocabulary_lookup(spark):
    model = train_language_model(
        Odd.docs(spark).filter("lang = 'en'"), broadcast_terms=50
    )
    rows = collect_tuples(
        score_documents(Odd.docs(spark), model),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )

    training_texts = [text for text, lang in zip(Odd.texts, Odd.langs) if lang == "en"]
    expected = brute_force.unigram_scores(training_texts, Odd.texts)
    assert 0 < len(model.common) <= 50
    assert np.array(sorted(rows))[:, :3] == pytest.approx(np.array(sorted(expected)))
    assert all(-np.inf < row[3] < 0 for row in rows)


def test_handles_empty_input(spark):
    model = train_language_model(make_docs_df(spark, []))
    assert collect_tuples(score_documents(make_docs_df(spark, []), model)) == []
    assert collect_tuples(
        score_documents(make_docs_df(spark, ["two words"]), model)
    ) == [(0, 3, 0, 0.0, 0.0, 1.0)]
