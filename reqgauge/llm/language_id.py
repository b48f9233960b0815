"""Language identification with unigram models over a fixed public subword vocabulary.

Each language is modelled as a probability distribution over subword pieces. The forward algorithm sums over all
segmentations of a word, so no language depends on the segmentation a tokenizer would choose. The probabilities are
learned by expectation maximisation (Kudo, 2018); the vocabulary is never changed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqgauge.llm.frames import (
    annotate_documents,
    compute_num_groups,
    map_chunks,
    materialize_and_clean_shuffles,
    deterministic_uniform,
)
from reqgauge.llm.piece_lattice import Lattice, PieceTrie
from reqgauge.llm.pieces import load_tokenizer, text_pieces
from reqgauge.llm.texts import (
    Terms,
    Texts,
    byte_class,
    offsets_to_parent_indices,
    segment_sums,
)

UNDETERMINED = "und"
# A model uses about 0.25 MB per language, and every task holds a copy.
MAX_LANGUAGES = 500

# Exclude ASCII digits and punctuation, which reflect content type more than language.
_WORD_BYTES = byte_class(rb"[a-z\x80-\xFF]")
_SMOOTHING = 0.01
_OTHER_LANGUAGE_PRIOR = 1e-4
_LATTICE_BYTES = 64 << 10
_LANGUAGES_PER_SWEEP = 32


@dataclass(frozen=True)
class LanguageModels:
    """Per-language unigram models. Array row i is `languages[i]`; the last row is a uniform model for all others."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_models(
    labelled_docs: DataFrame,
    model_path: str | None = None,
    docs_per_language: int = 5000,
    iterations: int = 3,
) -> LanguageModels:
    """Train on the `text` and `lang` columns, sampling about `docs_per_language` rows per language.

    `model_path` is the SentencePiece model that provides the vocabulary. Rows whose language is null or `und`,
    or whose text has no letters, are ignored. Rows are not deduplicated.
    """
    spark = labelled_docs.sparkSession
    trie = PieceTrie(text_pieces(load_tokenizer(model_path)))
    valid_docs = labelled_docs.select(
        _valid_text().alias("text"), F.col("lang").cast("string")
    )
    valid_docs = valid_docs.filter((F.col("lang") != UNDETERMINED) & _has_letter())
    lang_counts = dict(
        sorted(valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} languages")
    n_docs = np.array(list(lang_counts.values()), float)
    log_uniform = np.full((1, len(trie.pieces)), -np.log(len(trie.pieces)))
    # Start with all segmentations of a word equally likely.
    log_probabilities = np.zeros((len(lang_counts), len(trie.pieces)))
    if lang_counts:
        sampling_rates = pa.table(
            {
                "lang": list(lang_counts),
                "language": range(len(lang_counts)),
                "share": docs_per_language / n_docs,
            }
        )
        sample = valid_docs.join(
            F.broadcast(spark.createDataFrame(sampling_rates)), "lang"
        ).filter(deterministic_uniform("text") < F.col("share"))
        word_counts = materialize_and_clean_shuffles(
            _count_words(sample.select("text", "language")).repartition(
                compute_num_groups(spark, 0, 1)
            )
        )
        for _ in range(max(iterations, 1)):
            piece_counts = _expected_counts(word_counts, trie, log_probabilities)
            piece_probabilities = piece_counts / np.maximum(
                piece_counts.sum(axis=1, keepdims=True), 1
            )
            log_probabilities = np.log(
                (1 - _SMOOTHING) * piece_probabilities
                + _SMOOTHING * np.exp(log_uniform)
            )
    log_priors = np.log([*n_docs / max(n_docs.sum(), 1), _OTHER_LANGUAGE_PRIOR])
    return LanguageModels(
        trie, list(lang_counts), log_priors, np.vstack([log_probabilities, log_uniform])
    )


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, the most likely trained language for the whole text, and its posterior probability `score`.

    The score is near 0 if the text fits none of the languages. Null texts and texts with no letters get `und` with
    score 0, as does every text if no languages were trained. Ties are broken by language code in code point order.
    Each row is classified independently from its text, without a shuffle.
    """
    labels = pa.array([*models.languages, UNDETERMINED])

    def predict(texts: Texts, has_letter: pa.Array):
        log_joint = log_likelihoods(texts, models) + models.log_priors[:, None]
        posterior = np.exp(log_joint - log_joint.max(axis=0))
        posterior /= posterior.sum(axis=0)
        best_idx = log_joint[: max(len(models.languages), 1)].argmax(axis=0)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(
            models.languages
        )
        scores = posterior[best_idx, np.arange(len(texts))]
        return labels.take(
            np.where(is_classifiable, best_idx, len(labels) - 1)
        ), np.where(is_classifiable, scores, 0.0)

    return annotate_documents(
        docs,
        predict,
        "lang_pred string, score double",
        _has_letter(),
        text=_valid_text(),
    )


def log_likelihoods(texts: Texts, models: LanguageModels) -> np.ndarray:
    """Return each text's log-likelihood under each model. The forward algorithm runs once per distinct word."""
    words = _tokenize_words(texts)
    text_scores = []
    for start in range(0, len(models.log_probabilities), _LANGUAGES_PER_SWEEP):
        model_batch = models.log_probabilities[start : start + _LANGUAGES_PER_SWEEP]
        word_scores = np.empty((len(model_batch), len(words.distinct)))
        for rows, chunk in Texts.of(words.distinct).chunks(_LATTICE_BYTES):
            word_scores[:, rows] = Lattice(models.trie, chunk).log_likelihoods(
                model_batch
            )
        text_scores += [
            segment_sums(row[words.codes], words.bounds) for row in word_scores
        ]
    return np.array(text_scores)


def _valid_text() -> Column:
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _tokenize_words(texts: Texts) -> Terms:
    return Texts.of(pc.utf8_lower(texts.to_arrow().view(pa.large_string()))).words(
        _WORD_BYTES
    )


def _count_words(sample: DataFrame) -> DataFrame:
    def count_chunk_words(texts: Texts, languages: pa.Array):
        words = _tokenize_words(texts)
        packed_keys = (
            languages.to_numpy()[offsets_to_parent_indices(words.bounds)] << 32
            | words.codes
        )
        packed_keys, occurrences = np.unique(packed_keys, return_counts=True)
        return (
            words.distinct.take(packed_keys & 0xFFFFFFFF),
            packed_keys >> 32,
            occurrences,
        )

    partial_counts = map_chunks(
        sample, count_chunk_words, "word binary, language long, occurrences long"
    )
    return partial_counts.groupBy("word", "language").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _expected_counts(
    word_counts: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step: compute the expected count of each piece in each language's words."""

    def compute_chunk_counts(chunk: Texts, languages: pa.Array, occurrences: pa.Array):
        flat_indices, values = [], []
        for language in np.unique(languages):
            language_mask = languages.to_numpy() == language
            lattice = Lattice(trie, Texts.of(chunk.to_arrow().filter(language_mask)))
            counts = lattice.expected_counts(
                log_probabilities[language], occurrences.to_numpy()[language_mask]
            )
            flat_indices.append(language * len(counts) + np.flatnonzero(counts))
            values.append(counts[counts != 0])
        return np.concatenate(flat_indices), np.concatenate(values)

    partial_counts = map_chunks(
        word_counts, compute_chunk_counts, "cell long, uses double", 4 * _LATTICE_BYTES
    )
    flat_indices, values = partial_counts.groupBy("cell").sum("uses").toArrow().columns
    # Round to remove floating-point noise that depends on summation order.
    counts = np.bincount(
        flat_indices.to_numpy(), values.to_numpy().round(4), log_probabilities.size
    )
    return counts.reshape(log_probabilities.shape)
