"""Report queries that run each corpus operator with production settings on the tables in a data directory.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `benchmark.parquet`
(`item_id`, `text`) and `pages.parquet` (`page_id`, `url`, `html`). Where a report's columns can be computed exactly
in SQL, a simple DuckDB reference query follows it, and the tests compare the two.
"""

from __future__ import annotations

import string
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqgauge.llm import quality
from reqgauge.llm.decontamination import find_contamination
from reqgauge.llm.frames import materialize_and_clean_shuffles
from reqgauge.llm.jaccard_join import near_duplicate_groups
from reqgauge.llm.language_id import identify_language, train_language_models
from reqgauge.llm.line_dedup import remove_boilerplate
from reqgauge.llm.lm_scoring import score_documents, train_language_model
from reqgauge.llm.mixing import balance_sources, list_sources, with_word_counts
from reqgauge.llm.substring_dedup import remove_repeated_substrings
from reqgauge.llm.token_counts import count_tokens
from reqgauge.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from reqgauge.sources.filesystem import escape_glob

CONTEXT_TOKENS = 4096
# Weights are assigned round-robin to sources sorted by name. The total budget is 1.5 times the corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

_NON_SPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERED_TEXT = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)


def _words_sql(pattern: str, text: str = _LOWERED_TEXT) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{pattern}')"


def _ngrams_sql(width: str) -> str:
    return f"[array_to_string(words[i + 1 : i + {width}], ' ') FOR i IN range(len(words) - {width} + 1)]"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(
        escape_glob(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def standard_mix(doc_sizes: DataFrame) -> DataFrame:
    """Run `balance_sources` with `SOURCE_WEIGHTS` and `MIX_BUDGET`, sampling each document at most twice."""
    return balance_sources(
        doc_sizes,
        dict(zip(list_sources(doc_sizes), cycle(SOURCE_WEIGHTS))),
        MIX_BUDGET,
        max_copies=2,
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text after removing lines that occur in ten or more sources."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


BOILERPLATE_FREE_TEXTS_SQL = r"""
WITH split AS (SELECT row_number() OVER () AS serial, *, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT * EXCLUDE (parts, text), text = '' AS empty, unnest(coalesce(parts, [NULL])) AS line,
        generate_subscripts(parts, 1) AS position, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content
    FROM split
),
judged AS (SELECT *, content != '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 10 AS goes FROM lines)
SELECT doc_id, count(*) FILTER (NOT empty) AS n_lines, count(*) FILTER (goes) AS n_removed_lines,
    if(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '')) AS text
FROM judged GROUP BY serial, doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    doc_sizes = with_word_counts(read_corpus_table(spark, data_dir)).select(
        "doc_id", "source", "size"
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mixed = standard_mix(materialize_and_clean_shuffles(doc_sizes))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using a language model trained with one seventh of the documents held out."""
    docs = read_corpus_table(spark, data_dir)
    model = train_language_model(docs.filter(~_is_held_out(7)))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model).withColumn("held_out", _is_held_out(7))
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and a digest of the matched items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, {_words_sql(_ALPHANUMERIC)} AS words FROM documents
),
items AS (SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_words_sql(_ALPHANUMERIC)} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width, unnest({_ngrams_sql("width")}) AS gram
    FROM items WHERE len(words) > 0
),
grams AS (
    SELECT serial, unnest(range(len(words) - width + 1)) AS first, unnest({_ngrams_sql("width")}) AS gram
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hits AS (SELECT serial, item_id, unnest(range(first, first + width)) AS position FROM grams JOIN windows USING (gram))
SELECT doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT serial, doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (serial)
GROUP BY serial, doc_id, n_words
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using models trained with a quarter of the documents held out."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_language(
        docs, train_language_models(docs.filter(~_is_held_out(4)))
    )
    return predictions.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document has repeated 400-byte substrings, how much is removed, and a digest of the rest."""
    cleaned = remove_repeated_substrings(read_corpus_table(spark, data_dir))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    has_repeats = (F.col("n_removed") > 0).alias("has_repeats")
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", n_spans, digest, has_repeats
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main signals, whether it is too short or repetitive, and if it passes all prose rules."""
    signals = (
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    )
    evaluated = quality.evaluate_quality(
        read_corpus_table(spark, data_dir), report=signals
    )
    base_failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words").alias(
        "base_failed"
    )
    return evaluated.select(
        "doc_id", *(signal.__name__ for signal in signals), base_failed, "kept"
    )


QUALITY_SIGNALS_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, {_words_sql(_NON_SPACE, "text")} AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '{_NON_SPACE}')] AS lines
    FROM documents
),
grams AS (SELECT serial, unnest(range(len(words) - 7)) AS first, unnest({_ngrams_sql("8")}) AS gram FROM docs),
recurring AS (FROM grams QUALIFY count(*) OVER (PARTITION BY serial, gram) > 1),
covered AS (SELECT DISTINCT serial, unnest(range(first, first + 8)) FROM recurring)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN (SELECT serial, count(*) AS repeated FROM covered GROUP BY serial) USING (serial)
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    token_counts = count_tokens(read_corpus_table(spark, data_dir))
    return token_counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed by `URL_RULES`, falling back to its host's reputation."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def _is_held_out(n_folds: int) -> Column:
    """Return a predicate selecting one of `n_folds` folds by the id's CRC32. Rows with a null id are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(2)
