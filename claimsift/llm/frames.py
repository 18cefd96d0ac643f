"""DataFrame helpers for the text operators: Arrow batching, annotation columns and row keys."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from claimsift.llm.arrays import bounded_slices
from claimsift.operators.ordering import number_rows
from claimsift.workers import prepare_workers

# Texts are processed in chunks of this size because intermediate arrays are many times larger.
# A text over the limit gets its own chunk and is never split.
PIECE_BYTES = 2**19

Columns = Mapping[str, object]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``limit`` bytes or list elements in ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for row_slice in bounded_slices(
            length_fn(values).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def annotate(
    docs: DataFrame,
    inputs: Sequence[Column | str],
    func: Callable[..., Columns],
    schema: str,
    chunk_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``func`` receives ``inputs`` as Arrow arrays, chunked by the size of the first input. No other
    column leaves the JVM.
    """
    prepare_workers(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    names = [str(i) for i in range(len(inputs))]

    def annotate_batch(*arrays: pa.Array) -> pa.Array:
        chunks = split_batches(
            [pa.record_batch(list(arrays), names)], names[0], chunk_bytes
        )
        results = [
            _to_record_batch(func(*chunk.columns), arrow_schema) for chunk in chunks
        ]
        return pa.concat_batches(results).to_struct_array()

    # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice.
    udf = arrow_udf(annotate_batch, spark_schema).asNondeterministic()
    struct_column = unique_column_name(docs, "annotations")
    annotated = docs.withColumn(struct_column, udf(*inputs))
    return annotated.withColumns(
        {name: col(struct_column)[name] for name in spark_schema.names}
    ).drop(struct_column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column name to values."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(map_partition, schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_row_keys(
    docs: DataFrame, id_column: str, text_column: str
) -> tuple[DataFrame, str]:
    """Add a unique integer key ordered by id (nulls last), and return the DataFrame and key name.

    Unique, non-null integer ids are used directly. Otherwise the rows are numbered and
    materialized, which requires a global sort.
    """
    key_column = unique_column_name(docs, "key")
    ids = docs.select(col(id_column).alias("id"))
    invalid_ids = ids.groupBy("id").count().where("id IS NULL OR count > 1")
    if isinstance(ids.schema["id"].dataType, IntegralType) and invalid_ids.count() == 0:
        return docs.withColumn(key_column, col(id_column).cast("long")), key_column
    packed = docs.select(
        col(id_column).alias("id"),
        xxhash64(text_column).alias("digest"),
        struct("*").alias("row"),
    )
    numbered = number_rows(packed, [asc_nulls_last("id"), "digest"], key_column)
    return numbered.select("row.*", key_column), key_column


def join_results(keyed: DataFrame, key_column: str, results: DataFrame) -> DataFrame:
    """Left join ``results``, at most one row per ``key``, to the output of :func:`with_row_keys`.

    Result columns replace existing columns of the same name and are null for unmatched rows.
    """
    names = [name for name in results.columns if name != "key"]
    return (
        keyed.drop(*names)
        .join(results.withColumnRenamed("key", key_column), key_column, "left")
        .drop(key_column)
    )
