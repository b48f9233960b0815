import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    Odd,
    make_docs_df,
    apply_random_edits,
    generate_text,
    make_docs_table,
)
from tests.support import group_rows, values

QUESTION = generate_text(900, 25)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1, 2], "text": [QUESTION, generate_text(5, 12)]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, folder, monkeypatch
):
    clean_texts = [generate_text(seed, 100) for seed in range(100, 124)]
    expected_drops = {
        "language_id": ["12345 !!!", None, "Совсем другой язык и другое письмо"],
        "line_dedup": ["the there\n"],
        "near_duplicates": [clean_texts[0], apply_random_edits(clean_texts[1], 0, 1)],
        "decontamination": [f"{generate_text(200, 60)} {QUESTION}"],
    }
    texts = [f"{text}\nthe there" for text in clean_texts] + [
        text for stage_texts in expected_drops.values() for text in stage_texts
    ]
    langs = ["en"] * 20 + [None] * (len(texts) - 20)
    sources = [f"site {i % 12}" for i in range(len(texts))]
    pq.write_table(
        make_docs_table(texts, lang=langs, source=sources), folder / "documents.parquet"
    )
    stage_input_ids = []

    def record_inputs(stage):
        def wrapper(session, docs_df, data_dir):
            stage_input_ids.append(set(values(docs_df, "doc_id")))
            return stage(session, docs_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    mixed_rows = corpus_pipeline.run(spark, str(folder)).collect()

    dropped = [
        [texts[doc_id] for doc_id in sorted(before - after)]
        for before, after in zip(stage_input_ids, stage_input_ids[1:])
    ]
    assert dropped == list(expected_drops.values())
    assert all(
        (row.text, row.n_chars, row.lang)
        == (clean_texts[row.doc_id], len(row.text), "en")
        for row in mixed_rows
    )
    copies = {
        tuple(sorted(row.copy for row in rows))
        for rows in group_rows(mixed_rows, lambda row: row.doc_id).values()
    }
    assert copies == {(1,), (1, 2)}
    assert sum(row.size for row in mixed_rows) == pytest.approx(1.5 * 2400, abs=12 * 50)


def test_keeps_one_copy_of_article_duplicated_across_all_sources(spark, folder):
    article = f"{generate_text(1, 60)}\n{generate_text(2, 60)}"
    docs_df = make_docs_df(
        spark, [article] * 15, source=[f"site {i}" for i in range(15)]
    )

    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs_df, str(folder))
    deduplicated_df = corpus_pipeline.keep_one_of_each_group(
        spark, stripped_df, str(folder)
    )

    assert [(row.doc_id, row.text) for row in deduplicated_df.collect()] == [
        (0, article)
    ]


@pytest.mark.parametrize(
    ("stage", "n_dropped"),
    [
        ("language_id", 3),
        ("line_dedup", 0),
        ("near_duplicates", 3),
        ("decontamination", 1),
    ],
)
def test_filtering_stages_handle_edge_cases(spark, folder, stage, n_dropped):
    filtered_df = dict(corpus_pipeline.STAGES)[stage](
        spark, Odd.docs(spark), str(folder)
    )
    assert filtered_df.dtypes == make_docs_df(spark, []).dtypes
    assert len(filtered_df.collect()) == len(Odd.ids) - n_dropped


def test_mixing_handles_edge_cases(spark, folder):
    mixed_df = corpus_pipeline.mix_sources(spark, Odd.docs(spark), str(folder))
    ids = values(mixed_df, "doc_id")
    assert mixed_df.columns == [*DOCUMENT_SCHEMA.names, "size", "copy"]
    assert ids.count(4) == 6 and not {1, 2, 3} & set(ids)


def test_handles_empty_input(spark, folder):
    pq.write_table(make_docs_table([]), folder / "documents.parquet")
    assert corpus_pipeline.run(spark, str(folder)).collect() == []
