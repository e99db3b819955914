"""Shared helpers for identifying, tokenizing and filtering documents."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    transform,
    translate,
    xxhash64,
)

from loanbook.llm.steps import broadcast_if_small, stored

# Ids may be null or duplicated, so reports use a composite key of id and text hash.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def with_text_hash(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text_hash``, ``text`` (empty if null) and ``extra_columns``."""
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *extra_columns,
    )


def with_binary_text(docs: DataFrame) -> DataFrame:
    """Cast ``text`` to UTF-8 bytes so that Python workers can read it without decoding."""
    return docs.withColumn("text", col("text").cast("binary"))


def lower_ascii(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer would otherwise inline the expression into a lambda and re-evaluate it per element.
    """
    return transform(array(value), body)[0]


def drop_documents(
    docs: DataFrame, report_df: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Return the rows of ``docs`` that are not in the report, preserving all columns.

    ``extra_keys`` adds join keys, mapping report column names to expressions on ``docs``.
    """
    return _join_report(docs, report_df, extra_keys, "anti")


def keep_documents(docs: DataFrame, report_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that are in the report, preserving all columns."""
    return _join_report(docs, report_df, {}, "semi")


def _join_report(
    docs: DataFrame, report_df: DataFrame, extra_keys: Mapping[str, Column], how: str
) -> DataFrame:
    keys_df = stored(
        report_df.select("doc_id", xxhash64("text_hash", *extra_keys).alias("key"))
    )
    join_conditions = [
        docs["doc_id"].cast("long").eqNullSafe(keys_df["doc_id"]),
        xxhash64(xxhash64(docs["text"]), *extra_keys.values()) == keys_df["key"],
    ]
    return docs.join(broadcast_if_small(keys_df), join_conditions, how)
