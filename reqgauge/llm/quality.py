"""Quality rules, applied as a short-circuit cascade.

A document goes as soon as one rule fails it, so later rules see fewer documents. Each rule's cost and share of
rejections are measured on a sample, and the rules run in falling order of rejections per second. The order
decides how much work is done, never which documents stay.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reqgauge.llm.frames import annotate_documents, map_chunks, text_bytes
from reqgauge.llm.texts import (
    NON_SPACE,
    Texts,
    byte_class,
    coverage_mask,
    ngram_hashes,
    offsets_to_parent_indices,
    segment_sums,
)

Signal = Callable[[Texts], np.ndarray]

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_CAPITALS = byte_class(rb"[A-Z]")
_LINE_BYTES = byte_class(rb"[^\n]")
# Classes of the bytes with which a character starts in UTF-8.
_WORD_CHARACTERS = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_LETTERS = byte_class(rb"[A-Za-z\xC0-\xFF]")

_REPEAT_WINDOW = 8
_DOCS_PER_PROFILING_TASK = 500


def n_words(texts: Texts) -> np.ndarray:
    """Runs of characters between ASCII white space."""
    return texts.word_counts()


def word_chars(texts: Texts) -> np.ndarray:
    """Code points in words."""
    return segment_sums(texts.mask(_WORD_CHARACTERS), texts.bounds)


def n_symbols(texts: Texts) -> np.ndarray:
    """Characters that are typical of markup and menus."""
    return segment_sums(texts.mask(_SYMBOLS), texts.bounds)


def n_letters(texts: Texts) -> np.ndarray:
    """ASCII letters and all characters outside ASCII."""
    return segment_sums(texts.mask(_LETTERS), texts.bounds)


def n_capitals(texts: Texts) -> np.ndarray:
    """The letters A to Z."""
    return segment_sums(texts.mask(_CAPITALS), texts.bounds)


def n_lines(texts: Texts) -> np.ndarray:
    """Lines that are not empty."""
    return texts.word_counts(_LINE_BYTES)


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of their text."""
    lines = texts.words(_LINE_BYTES)
    distinct = Texts.of(lines.distinct)
    worded = (segment_sums(distinct.mask(NON_SPACE), distinct.bounds) > 0)[lines.codes]
    pairs = np.sort(
        (offsets_to_parent_indices(lines.bounds) << 32 | lines.codes)[worded]
    )
    return np.bincount(pairs[1:][pairs[1:] == pairs[:-1]] >> 32, minlength=len(texts))


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Words inside any run of eight that their text holds more than once. Hashes find the runs; words decide."""
    words = texts.words()
    numbers = offsets_to_parent_indices(words.bounds) << 32 | words.codes
    starts = words.window_starts(_REPEAT_WINDOW)
    starts = starts[
        _duplicate_mask(pa.array(ngram_hashes(numbers, starts, _REPEAT_WINDOW)))
    ]
    windows = numbers[starts[:, None] + np.arange(_REPEAT_WINDOW)]
    spelled = Texts(
        windows.tobytes(),
        np.arange(len(starts) + 1) * _REPEAT_WINDOW * windows.itemsize,
    )
    starts = starts[_duplicate_mask(spelled.to_arrow())]
    return segment_sums(
        coverage_mask(starts, starts + _REPEAT_WINDOW, len(numbers)), words.bounds
    )


def _duplicate_mask(values: pa.Array) -> np.ndarray:
    codes = values.dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1


@dataclass(frozen=True)
class Rule:
    """`fails` gets one array for each of `signals` and tells which texts to reject."""

    name: str
    signals: tuple[Signal, ...]
    fails: Callable[..., np.ndarray]


@dataclass(frozen=True)
class RuleProfile:
    """What a rule did alone on a sample: the share of documents that it rejected, and CPU seconds per document."""

    rule: Rule
    rejection: float
    cost: float


# For prose in scripts that put spaces between words, after Rae et al. (2021).
PROSE_RULES = (
    Rule("too_short", (n_words,), lambda words: words < 20),
    Rule(
        "repeated_passages",
        (n_repeat_words, n_words),
        lambda repeated, words: 100 * repeated > 30 * words,
    ),
    Rule(
        "repeated_lines",
        (n_dup_lines, n_lines),
        lambda repeated, lines: 2 * repeated > lines,
    ),
    Rule(
        "many_symbols",
        (n_symbols, n_words),
        lambda symbols, words: 10 * symbols > words,
    ),
    Rule(
        "odd_word_length",
        (word_chars, n_words),
        lambda chars, words: (chars < 2 * words) | (chars > 12 * words),
    ),
    Rule(
        "few_letters",
        (n_letters, word_chars),
        lambda letters, chars: 2 * letters < chars,
    ),
    Rule(
        "mostly_capitals",
        (n_capitals, n_letters),
        lambda capitals, letters: 2 * capitals > letters,
    ),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    report: Sequence[Signal] = (),
    sample_docs: int = 4000,
) -> DataFrame:
    """Add `kept`, which is true if a row passes all `rules`, and `rejected_by`, the rule that stopped it.

    Of several rules that a row fails, `rejected_by` names the one that happened to run first. The signals in
    `report` are computed for every row and added under their own names. About `sample_docs` rows order the rules.

    Every signal of a null or empty text is 0, so `PROSE_RULES` reject it as too short. A value exactly on a limit
    passes. Each row is judged by its text alone.
    """
    return apply_cascade(
        docs,
        [profile.rule for profile in profile_rules(docs, rules, sample_docs)],
        report,
    )


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_docs: int = 4000
) -> list[RuleProfile]:
    """Measure each rule on a sample, and return the most rejections per cost first. Ties go to the cheaper rule."""

    def measure(texts: Texts):
        rejected, seconds = [], []
        for rule in rules:
            began = time.thread_time()
            rejected.append(
                np.count_nonzero(
                    rule.fails(*(signal(texts) for signal in rule.signals))
                )
            )
            seconds.append(time.thread_time() - began)
        return (
            np.arange(len(rules)),
            np.full(len(rules), len(texts)),
            np.array(rejected),
            np.array(seconds),
        )

    sample = docs.select(text_bytes()).sample(
        min(1.0, sample_docs / max(docs.count(), 1)), seed=0
    )
    # In batches of a few rows, the time would be that of calling a rule and not that of its work.
    sample = sample.repartition(1 + sample_docs // _DOCS_PER_PROFILING_TASK)
    measured = map_chunks(
        sample, measure, "rule long, docs long, rejected long, seconds double"
    )
    totals = measured.groupBy("rule").sum("docs", "rejected", "seconds").collect()
    rates = {
        number: (rejected / n_docs, seconds / n_docs)
        for number, n_docs, rejected, seconds in totals
    }
    profiles = [
        RuleProfile(rule, *rates.get(number, (0.0, 0.0)))
        for number, rule in enumerate(rules)
    ]
    return sorted(
        profiles,
        key=lambda profile: (
            -profile.rejection / max(profile.cost, 1e-12),
            profile.cost,
        ),
    )


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[Signal] = ()
) -> DataFrame:
    """`judge_quality` with the rules in the given order. A signal is computed once, for the rows still in the race."""

    def judge(texts: Texts):
        known = {signal: signal(texts) for signal in report}
        reported = list(known.values())
        stopped_by = np.full(len(texts), len(rules))
        alive = np.arange(len(texts))
        for number, rule in enumerate(rules):
            known |= {
                signal: signal(texts) for signal in rule.signals if signal not in known
            }
            failed = rule.fails(*(known[signal] for signal in rule.signals))
            stopped_by[alive[failed]] = number
            if failed.all():
                break
            if failed.any():
                alive, texts = alive[~failed], Texts.of(
                    texts.to_arrow().filter(~failed)
                )
                known = {signal: values[~failed] for signal, values in known.items()}
        names = pa.array([*(rule.name for rule in rules), None], pa.string())
        return *reported, stopped_by == len(rules), names.take(stopped_by)

    fields = [
        *(f"{signal.__name__} long" for signal in report),
        "kept boolean",
        "rejected_by string",
    ]
    return annotate_documents(docs, judge, ", ".join(fields))
