"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.sources.scratch import temporary_tables

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes an intermediate DataFrame to the shared checkpoint directory and reads it back.

    A checkpoint survives executor loss, so its shuffle files are cleaned up immediately and only one step's
    shuffle data is on disk at a time. The temporary tables are deleted when the context exits.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with temporary_tables(spark) as checkpoint:
            yield checkpoint
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def bitwise_or(columns: Iterable[Column]) -> Column:
    """Return the bitwise OR of the given columns."""
    return reduce(lambda acc, column: acc.bitwiseOR(column), columns)


def unique_column_name(rows: DataFrame, name: str = "_work") -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing columns of the same name."""
    temp_col = unique_column_name(rows)
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in rows.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def document_key(id_col: str, text_col: str) -> Column:
    """Build the composite key that identifies and orders documents: the id (nulls first), then a hash of the text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def deduplicate_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Keep one row per ``document_key``. The texts are shuffled only if there are duplicate ids."""
    if docs.groupBy(F.col(id_col).alias("id")).count().filter("count > 1").isEmpty():
        return docs
    key_col = unique_column_name(docs)
    return (
        docs.withColumn(key_col, document_key(id_col, text_col))
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def join_to_documents(
    docs: DataFrame, join_key: Column, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left join a (key, value) DataFrame to the documents. Return the joined DataFrame and the value column name."""
    key_col = unique_column_name(docs, "_key")
    value_col = unique_column_name(docs, "_found")
    # A shuffle hash join streams the documents, whereas a sort-merge join would sort them with their texts.
    results = results.toDF(key_col, value_col).hint("shuffle_hash")
    return (
        docs.withColumn(key_col, join_key).join(results, key_col, "left").drop(key_col),
        value_col,
    )


def prepare_for_skew_join(aggregates: DataFrame) -> DataFrame:
    """Add hints to an aggregate joined back to its source rows. The extra shuffle lets Spark split skewed keys."""
    return aggregates.hint("rebalance").hint("shuffle_hash")


def split_by_hash(rows: DataFrame, key_col: str, parts: int) -> list[DataFrame]:
    """Hash-partition rows by key into ``parts`` DataFrames.

    Checkpointing them sequentially limits shuffle disk usage to one part at a time.
    """
    return [
        rows.filter(F.pmod(F.xxhash64(key_col), parts) == part) for part in range(parts)
    ]


def stacked(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def find_rows_with_duplicate_keys(rows: DataFrame, key_col: str) -> DataFrame:
    """Return all rows whose key occurs more than once."""
    return rows.join(
        prepare_for_skew_join(
            rows.groupBy(key_col).count().filter("count > 1").select(key_col)
        ),
        key_col,
        "left_semi",
    )


def find_duplicates_after_first(
    rows: DataFrame, key_col: str, checkpoint: Store
) -> DataFrame:
    """Return all rows except the first for each key, ranking rows by the remaining columns."""
    sort_key = F.struct(*rows.drop(key_col).columns)
    duplicates = checkpoint(find_rows_with_duplicate_keys(rows, key_col))
    first_rows = prepare_for_skew_join(
        duplicates.groupBy(key_col).agg(F.min(sort_key).alias("first"))
    )
    return (
        duplicates.join(first_rows, key_col)
        .filter(sort_key != F.col("first"))
        .select(*rows.columns)
    )
