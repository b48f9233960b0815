from collections import Counter

from pyspark.sql import functions as F

from reqgauge.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.llm import brute_force
from tests.llm.support import (
    Odd,
    assert_other_columns_preserved,
    make_docs_df,
    collect_sorted_by_id,
)
from tests.support import collect_multiset, collect_tuples


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    texts = [
        "Cookies\n\none\nmotto\nmotto",
        " Cookies\r\n\ntwo\nmotto",
        "Cookies\nCookies",
        "cookies\n\nmotto",
    ]
    docs_df = make_docs_df(
        spark, [*texts, "", None], source=["a", "b", None, "a", "c", "d"]
    )

    assert collect_sorted_by_id(
        remove_boilerplate(docs_df, min_sites=3), "text", "n_lines", "n_removed_lines"
    ) == [
        ("\none\nmotto\nmotto", 5, 1),
        ("\ntwo\nmotto", 4, 1),
        ("", 2, 2),
        ("cookies\n\nmotto", 3, 0),
        ("", 0, 0),
        (None, 0, 0),
    ]


def test_copies_count_once_preserves_body_of_syndicated_articles(spark):
    articles = [f"story {i}" for i in range(40) for _ in range(6)]
    docs_df = make_docs_df(
        spark,
        [f"menu\n{article}" for article in articles],
        source=[*"abcde", None] * 40,
    )

    assert set(collect_sorted_by_id(remove_boilerplate(docs_df, 3), "text")) == {("",)}
    assert collect_sorted_by_id(
        remove_boilerplate(docs_df, 3, copies_count_once=True), "text"
    ) == list(zip(articles))


def test_uses_exact_counts_for_estimates_near_threshold(spark):
    site_counts_df = spark.createDataFrame(
        [(n,) for n in (5, 100, *range(290, 311), 5000)], "line_hash long"
    )
    sites_df = site_counts_df.withColumn(
        "site", F.explode(F.sequence(F.lit(1), "line_hash"))
    )
    lines_df = sites_df.union(sites_df).withColumn(
        "site", F.xxhash64("line_hash", "site")
    )

    rows = sorted(
        collect_tuples(find_boilerplate_lines(lines_df, min_sites=300, precision=6))
    )

    assert rows[:-1] == [(n, n, True) for n in range(300, 311)]
    assert rows[-1][0] == 5000 != rows[-1][1] and not rows[-1][2]


def test_reassembles_text_with_many_lines(spark):
    docs_df = make_docs_df(
        spark, ["".join(f"menu\n{n}\n" for n in range(100_000)), "menu"], source="ab"
    )
    assert collect_sorted_by_id(remove_boilerplate(docs_df, 2), "text") == [
        ("".join(f"{n}\n" for n in range(100_000)),),
        ("",),
    ]


def test_handles_edge_cases(spark):
    cleaned_df = remove_boilerplate(Odd.docs(spark), min_sites=3)
    expected = brute_force.without_boilerplate(Odd.texts, Odd.sources, 3)
    assert (
        collect_multiset(cleaned_df, "doc_id", "text")
        == Counter(zip(Odd.ids, expected))
        and expected != Odd.texts
    )
    assert_other_columns_preserved(cleaned_df, "n_lines")


def test_handles_empty_input(spark):
    assert collect_tuples(remove_boilerplate(make_docs_df(spark, []))) == []
