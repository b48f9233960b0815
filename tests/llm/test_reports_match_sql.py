"""Compare the exactly computed columns of the corpus reports with equivalent SQL queries."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reqgauge.llm import queries
from tests.llm.support import Odd, generate_text, make_docs_table
from tests.support import collect_multiset

STATEMENTS = {
    "boilerplate_free_texts": queries.BOILERPLATE_FREE_TEXTS_SQL,
    "benchmark_overlap": queries.BENCHMARK_OVERLAP_SQL,
    "quality_verdicts": queries.QUALITY_SIGNALS_SQL,
}


@pytest.fixture
def typical(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def awkward(tmp_path):
    """Write the edge-case rows except the very long one, plus lines shared by nine sources and by ten (one null)."""
    edge_case_docs = make_docs_table(
        Odd.texts, doc_id=Odd.ids, lang=Odd.langs, source=Odd.sources
    )[:-1]
    texts = [
        "menu",
        *[
            f" menu\r\n\nmotto\n{generate_text(seed, 9)}\n{generate_text(seed, 9)}"
            for seed in range(9)
        ],
    ]
    boilerplate_docs = make_docs_table(texts, source=[None, *"abcdefghi"])
    pq.write_table(
        pa.concat_tables([edge_case_docs, boilerplate_docs]),
        tmp_path / "documents.parquet",
    )
    items = {
        "item_id": [10, 9, 9, None, 3, 4],
        "text": [
            generate_text(1, 30),
            generate_text(1, 12),
            "X",
            "SHARE, this",
            None,
            "?!",
        ],
    }
    pq.write_table(pa.table(items), tmp_path / "benchmark.parquet")
    return tmp_path


@pytest.mark.parametrize("tables", ["typical", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = connection.sql(STATEMENTS[name])
        assert collect_multiset(
            getattr(queries, name)(spark, data_dir), *expected.columns
        ) == Counter(expected.fetchall())
