"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output of the
previous stage. Each result is materialized as Parquet in shared storage, so losing an executor never recomputes an
earlier stage. Columns outside the `documents` schema are dropped, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqgauge.llm.decontamination import find_contamination
from reqgauge.llm.frames import materialize_and_clean_shuffles
from reqgauge.llm.jaccard_join import drop_near_duplicates
from reqgauge.llm.language_id import identify_language, train_language_models
from reqgauge.llm.line_dedup import remove_boilerplate
from reqgauge.llm.mixing import explode_copies, with_word_counts
from reqgauge.llm.queries import read_corpus_table, standard_mix

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the labelled rows and drop documents scoring below `MIN_LANGUAGE_SCORE`.

    Null texts and texts without letters are dropped, and the result is empty if no row is labelled. Missing labels
    are filled with the prediction; existing labels are preserved. Duplicate rows are kept or dropped together.
    """
    scored_df = identify_language(docs.select(*COLUMNS), train_language_models(docs))
    confident_df = scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return confident_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources and drop documents left blank as a result.

    Identical texts count as one source, so a widely reprinted article is left for the next stage to deduplicate.
    `n_chars` is recomputed for modified texts. Rows with no removed lines, including null texts, are unchanged.
    """
    cleaned_df = remove_boilerplate(docs.select(*COLUMNS), copies_count_once=True)
    is_unchanged = F.col("n_removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group and one copy of any duplicate row.

    Null texts and texts without words are never treated as duplicates of other documents.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the `benchmark` table in `sf_dir`.

    Null texts are kept. Duplicate rows are kept or dropped together.
    """
    flagged_df = find_contamination(
        docs.select(*COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard mix and return one row per sampled `copy` of a document, with its `size` in words.

    A null source forms its own group, duplicate rows count separately, and texts without words are excluded.
    """
    return explode_copies(standard_mix(with_word_counts(docs.select(*COLUMNS)))).select(
        *COLUMNS, "size", "copy"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training mix."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs
