"""Helpers for building small test corpora. All texts, hosts and sources in these tests are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh ly".split(),
    "de": "sch ung ein ch keit ü ß ver ge pf tz ä lich au".split(),
    "fr": "eau é è ou que ç aux ier oi elle ê ment tre ai".split(),
}

# Column names that the operators use for output or intermediate results, plus names that need quoting.
CLASHING_COLUMNS = """
    annotation band before block bucket contaminated copies copy count digest earlier extra fingerprint gain host
    identity item_ids kept key lang_pred line_hash lines n_bytes n_hit n_lines n_shingles n_tokens n_words name node
    number original owner parts path place position priority rare rate removed removed_key repeats rule score serial
    shingles site spans target term tilt verdict a.b
""".split()


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_docs_table(texts, **overrides):
    """Build an Arrow table of documents, defaulting to sequential IDs from 0, English and a single source."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(
        {name: list(values) for name, values in {**defaults, **overrides}.items()},
        DOCUMENT_SCHEMA,
    )


def make_docs_df(spark, texts, **overrides):
    return spark.createDataFrame(make_docs_table(texts, **overrides))


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.lit("theirs") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def assert_other_columns_preserved(result_df, *replaced_columns):
    preserved_columns = [
        name for name in CLASHING_COLUMNS if name not in replaced_columns
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {
        tuple(row)
        for row in result_df.select(
            *[f"`{name}`" for name in preserved_columns]
        ).collect()
    } == {("theirs",) * len(preserved_columns)}


def collect_sorted_by_id(df, *columns):
    return [
        tuple(row[1:])
        for row in sorted(
            df.select("doc_id", *columns).collect(), key=lambda row: row[0]
        )
    ]


class Odd:
    """Test data with nulls in every column, blank and very long texts, duplicate rows and duplicate IDs."""

    _ROWS = [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\r\n\x0b\x0c", "de", ""),
        (None, generate_text(1, 120), "en", "web"),
        (None, generate_text(2, 90, "de"), "de", None),
        (0, generate_text(3, 30), "en", "news"),
        *[(4, f"Share this\n{generate_text(4, 100, 'fr')}", "fr", "news")] * 3,
        (5, generate_text(5, 80), "en", "web"),
        (5, apply_random_edits(generate_text(1, 120), 0, 1), None, "web"),
        (
            -(2**63),
            "Share this\nÉTÉ Été\u00a0été\u2028ǅ İ \x00 <s> ▁ a▁ b \U0001f9f6",
            "fr",
            None,
        ),
        (2**63 - 1, "x", "en", "web"),
        (6, f"{generate_text(6, 400_000)}\n Share this\r\n{'ab' * 3000}", "en", "web"),
    ]
    ids, texts, langs, sources = map(list, zip(*_ROWS))

    @classmethod
    def docs(cls, spark):
        return with_clashing_columns(
            make_docs_df(
                spark, cls.texts, doc_id=cls.ids, lang=cls.langs, source=cls.sources
            )
        )
