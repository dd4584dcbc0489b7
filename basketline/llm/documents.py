"""Readers for the corpus tables, and helpers for keying and packing documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.session import configure

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from an input directory."""
    return (
        configure(spark)
        .read.schema(DOCUMENTS_SCHEMA)
        .parquet(f"{data_dir}/documents.parquet")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table: 0/1 ``quality`` and ``toxic`` for some ``doc_id`` values."""
    return configure(spark).read.parquet(f"{data_dir}/labels.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key() -> Column:
    """Build a join and sort key for documents that tolerates null or duplicate ids.

    Documents sort by id, nulls last, then by a hash of the text. Only duplicate rows, with the same
    id and text, share a key.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def pack_documents(docs: DataFrame, **helper_columns: Column) -> DataFrame:
    """Pack each document into a ``row`` struct so helper columns cannot collide with its own."""
    aliased_columns = [column.alias(name) for name, column in helper_columns.items()]
    return docs.select(F.struct("*").alias("row"), *aliased_columns)


def unpack_documents(packed_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add result columns, replacing any with the same name."""
    row = F.col("row")
    fields = {
        name.lower(): row[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    fields |= {name: column.alias(name) for name, column in result_columns.items()}
    return packed_df.select(*fields.values())
