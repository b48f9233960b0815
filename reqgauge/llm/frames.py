"""Apply vectorized functions to a text column and join results back to their source rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reqgauge.llm.texts import CHUNK_BYTES, Texts
from reqgauge.operators.skew import prepare_for_skew_join
from reqgauge.scratch import materialize_as_parquet

SPANS_TYPE = "array<struct<start: long, end: long>>"

_CHUNKS_PER_BATCH = 4
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ChunkFunction = Callable[..., Sequence]


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def text_hash_key() -> Column:
    """Return the first 128 bits of the text's SHA-256, a join key that works even with null or duplicate ids."""
    return F.unhex(F.substring(F.sha2(text_bytes(), 256), 1, 32))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` in shared storage and delete its upstream shuffle files to free executor disk space."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def compute_num_groups(
    spark: SparkSession, total_size: int | None, target_size: int
) -> int:
    """Return a group count that keeps groups near or below `target_size`, with at least one per shuffle partition."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-(total_size or 0) // target_size),
    )


def attach(docs: DataFrame, lookup_df: DataFrame, name: str) -> DataFrame:
    """Left join `docs` to a (key, value) lookup table on `text_hash_key`, adding the value as column `name`.

    Unmatched rows get null. Spark may split partitions that are skewed by a heavily duplicated text.
    """
    key = unique_column_name(docs, f"{name}_key")
    return (
        docs.withColumn(key, text_hash_key())
        .join(prepare_for_skew_join(lookup_df.toDF(key, name)), key, "left")
        .drop(key)
    )


def annotate_documents(
    docs: DataFrame,
    func: ChunkFunction,
    schema_ddl: str,
    *extra_cols: Column,
    text: Column | None = None,
) -> DataFrame:
    """Add the columns in `schema_ddl`, which `func(texts, *extra_cols)` returns as arrays for each chunk of texts.

    Only the text and `extra_cols` are serialized to the Python workers.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute(*columns: pa.Array) -> pa.Array:
        batches = _apply_to_chunks(func, arrow_schema, columns, CHUNK_BYTES)
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF as nondeterministic so the optimizer does not duplicate the call in each filter on its result.
    annotate_udf = F.arrow_udf(compute, schema).asNondeterministic()
    result_col = unique_column_name(docs, "annotation")
    annotated_df = docs.withColumn(
        result_col, annotate_udf(text_bytes() if text is None else text, *extra_cols)
    )
    return annotated_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_chunks(
    df: DataFrame, func: ChunkFunction, schema_ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply `func` to chunks of `df`, whose first column must be the text.

    Unlike in `annotate_documents`, each chunk may produce any number of output rows.
    """
    _limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute(batches):
        for batch in batches:
            yield from _apply_to_chunks(func, arrow_schema, batch.columns, chunk_bytes)

    return df.mapInArrow(compute, schema)


def _apply_to_chunks(
    func: ChunkFunction,
    schema: pa.Schema,
    columns: Sequence[pa.Array],
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for row_slice, texts in Texts.of(columns[0]).chunks(chunk_bytes):
        arrays = func(texts, *(column[row_slice] for column in columns[1:]))
        yield pa.record_batch(list(arrays), names=schema.names).cast(schema)
    # Python workers are reused across tasks and would otherwise retain all the Arrow memory they have allocated.
    pa.default_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since several copies of each batch are held off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        # Spark closes a batch only after it exceeds the limit, so leave headroom to avoid a tiny trailing chunk.
        spark.conf.set(
            _ARROW_BATCH_BYTES_CONF, _CHUNKS_PER_BATCH * CHUNK_BYTES * 31 // 32
        )
