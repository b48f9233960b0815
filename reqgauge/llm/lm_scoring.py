"""Score documents with a log-bilinear language model trained on a full corpus.

Text is split on ASCII whitespace with A-Z lowercased, and one end token is appended. The network predicts symbols:
one for the end token, one per frequent word, and one shared by all other words. The shared symbol's probability is
divided in proportion to add-one smoothed counts, which stay in a Spark table, with one count reserved for unseen
words. The probabilities of all training tokens plus the unseen word therefore sum to 1 for every history.
"""

from __future__ import annotations

import copy
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqgauge.llm.frames import (
    annotate_documents,
    materialize_and_clean_shuffles,
    text_bytes,
)
from reqgauge.llm.log_bilinear import LogBilinear
from reqgauge.llm.terms import (
    MAX_COMMON_TERMS,
    collect_common_terms,
    count_terms,
    sum_term_values,
)
from reqgauge.llm.texts import Terms, Texts, concat_ranges, segment_sums

# The end symbol also pads histories at the start of a text.
_OTHER_WORD, _END, _FIRST_WORD = 0, 1, 2
_MIN_OCCURRENCES = 5


@dataclass(frozen=True)
class LanguageModel:
    """Trained model. `vocabulary` holds counts for all training words; `words` lists those with their own symbol."""

    vocabulary: DataFrame
    common: pa.Table
    words: pa.Array
    network: LogBilinear
    n_texts: int
    n_tokens: int
    smoothed_total: int


def train_language_model(
    docs: DataFrame,
    n_words: int = 16_384,
    context: int = 2,
    dimensions: int = 16,
    epochs: int = 1,
    rounds_per_epoch: int = 2,
    seed: int = 0,
    broadcast_terms: int = MAX_COMMON_TERMS,
) -> LanguageModel:
    """Count every word in `docs` and train on all tokens for `epochs` epochs.

    Up to `n_words` frequent words get embeddings. Each epoch splits the corpus across `rounds_per_epoch` rounds. In
    each round, every task trains the current network on its own partition, and Spark averages the parameters. The
    network therefore depends slightly on partitioning; the counts do not. A null or empty text is a single end token,
    and rows are not deduplicated. A model trained on empty input assigns probability 1 to every text.
    """
    if context < 1 or dimensions < 2 or dimensions % 2 or rounds_per_epoch < 1:
        raise ValueError(
            "A model needs a context, an even number of dimensions and at least one averaging"
        )
    texts = docs.select(text_bytes().alias("text"))
    vocabulary = materialize_and_clean_shuffles(count_terms(texts, _tokenize))
    n_texts = texts.count()
    n_distinct, n_occurrences = vocabulary.agg(
        F.count("*"), F.coalesce(F.sum("occurrences"), F.lit(0))
    ).first()
    n_tokens = n_occurrences + n_texts
    smoothed_total = n_tokens + n_distinct + min(n_texts, 1) + 1

    common_terms = collect_common_terms(vocabulary, broadcast_terms)
    frequent_terms = common_terms.filter(
        pc.greater_equal(common_terms["occurrences"], _MIN_OCCURRENCES)
    ).slice(0, n_words)
    counts = np.append(n_texts, frequent_terms["occurrences"].to_numpy()) + 1.0
    network = LogBilinear(
        np.append(max(smoothed_total - counts.sum(), 1), counts),
        context,
        dimensions,
        seed,
    )
    words = pa.array(frequent_terms["term"].to_pylist(), pa.large_binary())
    for step in range(epochs * rounds_per_epoch):
        in_round = (
            F.pmod(
                F.xxhash64(F.lit(step // rounds_per_epoch), "text"),
                F.lit(rounds_per_epoch),
            )
            == step % rounds_per_epoch
        )
        network = _train_and_average(
            texts.filter(in_round), network, words, (seed, step)
        )
    return LanguageModel(
        vocabulary, common_terms, words, network, n_texts, n_tokens, smoothed_total
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score`, `score` and `perplexity` per row.

    `score` is the text's log10 probability under the model, and `base_score` is its log10 probability under the
    add-one smoothed unigram baseline. A null or empty text is a single end token. Duplicate rows and rows with null
    ids are scored independently. Only `doc_id` and `text` are read; other input columns are not returned.
    """
    network, words = model.network, model.words

    def compute_context_gain(texts: Texts):
        histories, symbols, offsets = _build_examples(texts, words, network.context)
        return [
            segment_sums(
                network.log_probabilities(histories, symbols)
                - network.log_unigrams[symbols],
                offsets,
            )
        ]

    term_values = {
        "n_known": F.lit(1).cast("long"),
        "log_counts": F.log10(F.col("occurrences") + 1),
    }
    occurrences = model.common["occurrences"].to_numpy()
    common_terms = model.common.append_column(
        "n_known", pa.array(np.ones_like(occurrences))
    )
    common_terms = common_terms.append_column(
        "log_counts", pa.array(np.log10(occurrences + 1.0))
    )
    docs_with_gain = annotate_documents(
        docs.select("doc_id", "text"), compute_context_gain, "gain double"
    )
    doc_totals = sum_term_values(
        docs_with_gain,
        _tokenize,
        model.vocabulary.withColumns(term_values),
        common_terms,
        list(term_values),
    )

    n_tokens = F.col("n_terms") + 1
    is_trained = min(model.n_texts, 1)
    base_score = (
        F.col("log_counts")
        + math.log10(model.n_texts + 1)
        - n_tokens * math.log10(model.smoothed_total)
    )
    # P(word | symbol) is the same in both models, so the scores differ only by the symbol probabilities.
    score = base_score + is_trained * F.col("gain") / math.log(10)
    return doc_totals.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + is_trained).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _tokenize(texts: Texts) -> Terms:
    return texts.lowered().words()


def _build_examples(
    texts: Texts, words: pa.Array, context: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's history and target symbol, along with the token offsets of each text."""
    terms = _tokenize(texts)
    word_ids = (
        pc.index_in(terms.distinct, value_set=words)
        .fill_null(_OTHER_WORD - _FIRST_WORD)
        .to_numpy()
    )
    symbols = np.insert((word_ids + _FIRST_WORD)[terms.codes], terms.bounds[1:], _END)
    offsets = terms.bounds + np.arange(len(texts) + 1)
    histories = np.empty((len(symbols), context), np.int32)
    for lag in range(1, context + 1):
        histories[:, lag - 1] = np.roll(symbols, lag)
        histories[
            concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag)), lag - 1
        ] = _END
    return histories, symbols, offsets


def _train_and_average(
    texts: DataFrame, network: LogBilinear, words: pa.Array, seed: tuple[int, int]
) -> LogBilinear:
    """Train a copy per partition, then average each parameter row, weighted by the squared gradients each added."""
    value_cols = [
        "effort",
        *(f"value_{dimension}" for dimension in range(network.weights.shape[1])),
    ]

    def train_partition(batches):
        local_network = copy.deepcopy(network)
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for batch in batches:
            for _, chunk in Texts.of(batch.column(0)).chunks():
                histories, symbols, _ = _build_examples(
                    chunk, words, local_network.context
                )
                local_network.train(histories, symbols, rng)
        pa.default_memory_pool().release_unused()
        accumulator_delta = local_network.effort - network.effort
        rows = np.flatnonzero(accumulator_delta)
        columns = [
            rows,
            accumulator_delta[rows],
            local_network.effort[rows],
            *local_network.weights[rows].T,
        ]
        yield pa.record_batch(columns, names=["parameter", "evidence", *value_cols])

    value_schema = ", ".join(f"{name} float" for name in value_cols)
    updates = texts.mapInArrow(
        train_partition, f"parameter long, evidence float, {value_schema}"
    )
    weighted_means = [
        F.sum(F.col(name).cast("double") * F.col("evidence")) / F.sum("evidence")
        for name in value_cols
    ]
    rows, accumulators, *weights = (
        column.to_numpy()
        for column in updates.groupBy("parameter").agg(*weighted_means).toArrow()
    )
    averaged = copy.deepcopy(network)
    averaged.effort[rows], averaged.weights[rows] = accumulators, np.column_stack(
        weights
    )
    return averaged
