import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reqgauge.llm import quality
from reqgauge.llm.quality import (
    PROSE_RULES,
    Rule,
    apply_cascade,
    evaluate_quality,
    profile_rules,
)
from reqgauge.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.support import (
    Odd,
    assert_other_columns_preserved,
    make_docs_df,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import collect_tuples

SIGNALS = (
    quality.n_words,
    quality.word_chars,
    quality.n_symbols,
    quality.n_dup_lines,
    quality.n_repeat_words,
)
SIGNAL_NAMES = [signal.__name__ for signal in SIGNALS]

# Synthetic low-quality texts, keyed by the single rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 16)} {generate_text(3, 68)} {generate_text(2, 16)}",
    "repeated_lines": "\n".join([generate_text(4, 40), *["next"] * 5]),
    "many_symbols": generate_text(5, 40).replace(" ", "# ", 5),
    "odd_word_length": " ".join(
        generate_text(seed, 5).replace(" ", "") for seed in range(30)
    ),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "mostly_capitals": generate_text(6, 40).upper(),
}
TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "a ", "a\n", "é# ", "\n", " \r"]), max_size=40
).map("".join)
BOUNDARY_TEXTS = [
    generate_text(1, 20),
    f"{generate_text(2, 15)} {generate_text(3, 70)} {generate_text(2, 15)}",
    generate_text(5, 40).replace(" ", "# ", 4),
]


@given(st.lists(TEXT_STRATEGY, min_size=1))
@settings(deadline=None)
def test_signals_match_brute_force(texts):
    actual = zip(*(signal(Texts.of(pa.array(texts))) for signal in SIGNALS))
    assert list(actual) == [brute_force.quality_signals(text) for text in texts]


def test_rules_reject_low_quality_texts_regardless_of_order(spark):
    docs_df = make_docs_df(spark, [*LOW_QUALITY_TEXTS.values(), *BOUNDARY_TEXTS])
    expected = [(False, name) for name in LOW_QUALITY_TEXTS] + [(True, None)] * len(
        BOUNDARY_TEXTS
    )
    for rules in (PROSE_RULES, PROSE_RULES[::-1]):
        assert (
            collect_sorted_by_id(apply_cascade(docs_df, rules), "kept", "rejected_by")
            == expected
        )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_signal(texts):
        np.sort(np.random.default_rng(0).random(3_000_000))
        return texts.word_counts()

    rules = [
        Rule("useless", (quality.n_words,), lambda word_counts: word_counts < 0),
        Rule(
            "strict but costly",
            (expensive_signal,),
            lambda word_counts: word_counts < 30,
        ),
        Rule(
            "mild but cheap", (quality.n_words,), lambda word_counts: word_counts < 20
        ),
    ]
    profiles = profile_rules(
        make_docs_df(spark, [generate_text(n, n) for n in range(40)]),
        rules,
        sample_docs=100,
    )
    assert [(profile.rule, profile.rejection) for profile in profiles] == list(
        zip(rules[::-1], [0.5, 0.75, 0.0])
    )


def test_cascade_short_circuits_on_rejected_texts(spark):
    def raise_on_rejected_text(texts):
        if b"short" in texts.raw:
            raise ValueError("The first rule should have stopped this text")
        return texts.word_counts()

    rules = [
        PROSE_RULES[0],
        Rule("fussy", (raise_on_rejected_text,), lambda word_counts: word_counts > 30),
    ]
    result_df = apply_cascade(
        make_docs_df(
            spark, ["short", generate_text(1, 25), generate_text(2, 35)]
        ).coalesce(1),
        rules,
    )
    assert collect_sorted_by_id(result_df, "rejected_by") == [
        ("too_short",),
        (None,),
        ("fussy",),
    ]


def test_edge_case_rows(spark):
    result_df = evaluate_quality(Odd.docs(spark), report=SIGNALS)
    expected = [
        (*signals, signals[0] >= 20)
        for signals in map(brute_force.quality_signals, Odd.texts)
    ]
    assert sorted(collect_tuples(result_df, *SIGNAL_NAMES, "kept")) == sorted(expected)
    assert_other_columns_preserved(result_df, "n_words", "kept")


def test_empty_input(spark):
    assert collect_tuples(evaluate_quality(make_docs_df(spark, []))) == []
