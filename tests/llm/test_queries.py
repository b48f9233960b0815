"""Validate the built-in reports on a typical corpus against brute-force results, labels and held-out documents."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from reqgauge.llm import queries
from reqgauge.llm.pieces import load_tokenizer
from tests.llm import brute_force
from tests.llm.support import collect_sorted_by_id, generate_text, make_docs_table


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def docs(folder):
    return (
        pd.read_parquet(folder / "documents.parquet")
        .sort_values("doc_id")
        .set_index("doc_id")
    )


def held_out(docs, n_folds):
    return np.array(
        [crc32(str(doc_id).encode()) % n_folds == 2 for doc_id in docs.index]
    )


def to_pandas_by_id(df):
    return df.toPandas().set_index("doc_id").sort_index()


def test_boilerplate_free_texts(spark, folder, docs):
    actual = to_pandas_by_id(queries.boilerplate_free_texts(spark, folder))
    assert (
        list(actual.text)
        == brute_force.without_boilerplate(docs.text, docs.source, 10)
        != list(docs.text)
    )


def test_source_mix(spark, folder, docs):
    actual = to_pandas_by_id(queries.source_mix(spark, folder))
    sources = actual.groupby("source").agg(
        {"size": "max", "source_size": "max", "target": "max", "taken": "sum"}
    )
    target_per_weight = (sources.target / np.resize([3, 1, 2], len(sources)))[
        sources.target < 2 * sources.source_size
    ]

    assert list(actual["size"]) == [len(brute_force.words(text)) for text in docs.text]
    assert sources.target.sum() == pytest.approx(1.5 * actual["size"].sum())
    assert target_per_weight.min() == pytest.approx(target_per_weight.max())
    assert (
        (sources.taken - sources.target).abs() <= sources["size"] / 2
    ).all() and actual.copies.max() == 2


def test_language_model_scores(spark, folder, docs):
    actual = to_pandas_by_id(queries.language_model_scores(spark, folder))
    expected = brute_force.unigram_scores(docs.text[~held_out(docs, 7)], docs.text)

    assert list(actual.held_out) == list(held_out(docs, 7))
    assert actual[["n_tokens", "n_known", "base_score"]].to_numpy() == pytest.approx(
        np.array(expected)
    )
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    assert (
        actual.score[actual.held_out].sum() > actual.base_score[actual.held_out].sum()
    )


def test_benchmark_overlap(spark, folder, docs):
    expected = brute_force.measure_contamination(
        docs.text, pd.read_parquet(folder / "benchmark.parquet").to_numpy()
    )
    assert collect_sorted_by_id(
        queries.benchmark_overlap(spark, folder),
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
    ) == [
        (n_words, n_hit, len(ids), sha256(",".join(ids).encode()).hexdigest())
        for n_words, n_hit, ids in expected
    ]


def test_near_duplicates(spark, folder, docs):
    actual = collect_sorted_by_id(
        queries.near_duplicates(spark, folder), "n_shingles", "component_id", "n_links"
    )
    assert actual == [
        (n_shingles, docs.index[min_index], n_links)
        for n_shingles, min_index, n_links in brute_force.jaccard_groups(docs.text)
    ]


def test_document_languages(spark, folder, docs):
    actual = to_pandas_by_id(queries.document_languages(spark, folder))
    assert list(actual.held_out) == list(held_out(docs, 4))
    assert (actual.lang_pred == docs.lang)[actual.held_out].mean() >= 0.98


def test_repeated_substrings(spark, folder, docs):
    actual = collect_sorted_by_id(
        queries.repeated_substrings(spark, folder),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    expected = brute_force.without_repeats(docs.text, 400)
    assert actual == [
        (*counts, sha256(kept_bytes).hexdigest()) for *counts, kept_bytes in expected
    ]


def test_flags_repeated_substrings_regardless_of_document_length(spark, tmp_path):
    # Synthetic texts. Different brackets stop each match at the passage boundary.
    passage = generate_text(1, 100)[:400]
    too_short = generate_text(2, 100)[:399]
    texts_with_repeats = [
        f"({passage})",
        f"{generate_text(3, 2000)}[{passage}]",
        generate_text(4, 100) * 2,
    ]
    clean_texts = [
        generate_text(5, 4000),
        generate_text(6, 10),
        f"({too_short})",
        f"[{too_short}]",
        "",
        "",
        None,
    ]
    pq.write_table(
        make_docs_table(texts_with_repeats + clean_texts),
        tmp_path / "documents.parquet",
    )

    actual = collect_sorted_by_id(
        queries.repeated_substrings(spark, tmp_path), "has_repeats", "n_removed"
    )

    assert actual == [(True, 400), (True, 400), (True, len(texts_with_repeats[2]))] + [
        (False, 0)
    ] * len(clean_texts)


def test_quality_verdicts(spark, folder, docs):
    actual = to_pandas_by_id(queries.quality_verdicts(spark, folder))
    labelled = actual.join(
        pd.read_parquet(folder / "labels.parquet").set_index("doc_id"), how="inner"
    )

    assert list(actual.iloc[:, :5].itertuples(index=False)) == [
        brute_force.quality_signals(text) for text in docs.text
    ]
    assert not (actual.kept & actual.base_failed).any()
    assert (labelled.kept == labelled.quality).mean() >= 0.9


def test_document_token_counts(spark, folder, docs):
    counts = map(len, load_tokenizer(None).encode(list(docs.text)))
    actual = collect_sorted_by_id(
        queries.document_token_counts(spark, folder), "n_tokens", "over_limit"
    )
    assert actual == [(count, count > 4096) for count in counts]


def test_url_verdicts(spark, folder):
    actual = (
        queries.url_verdicts(spark, folder)
        .toPandas()
        .merge(pd.read_parquet(folder / "pages.parquet"), how="outer")
    )
    assert set(actual.verdict) == {"allow", "block"}
    assert list(actual.rule == "com/de/") == list(
        actual.url.str.contains(r"(?i:\.com)/de/")
    )
