"""Text column expressions and helpers for filtering and replicating documents."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.operators.joins import skew_join
from tremorcast.sources.scratch import checkpoint_with_aggregates


def clean_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def replicate_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Repeat each document `copies` times. 0 drops it; one without a decision is kept once.

    `decisions` has at most one row per `doc_id`, including the null id. Only decisions with
    `copies != 1` are joined, and the texts are not shuffled if their count is small enough.
    """
    join_key = _null_safe_id_key()
    changes, change_count = checkpoint_with_aggregates(
        decisions.filter(F.col("copies") != 1).select(
            join_key, F.col("copies").cast("int")
        ),
        F.count("*"),
    )
    keyed_documents = documents.select(join_key, F.struct("*").alias("row"))
    joined = skew_join(
        keyed_documents, changes, ["key"], spread_by=["key"], table_rows=change_count
    )
    repeats = F.explode(F.array_repeat(F.lit(True), F.coalesce("copies", F.lit(1))))
    return joined.select("row", repeats).select("row.*")


def filter_kept_rows(
    documents: DataFrame, decisions: DataFrame, content_digest: Column
) -> DataFrame:
    """Return each kept row exactly once, with all its columns.

    `decisions` has one row per document, with its `doc_id` and `kept_mark`. `kept_mark` is the
    document's `content_digest` if it is kept and null otherwise. Digests are only compared to
    disambiguate rows with duplicate ids.
    """
    affected_ids, ambiguous_id_count = checkpoint_with_aggregates(
        decisions.groupBy("doc_id")
        .agg(F.count("kept_mark").alias("kept"), F.count("*").alias("rows"))
        .filter((F.col("kept") == 0) | (F.col("rows") > 1)),
        F.count_if(F.col("kept") > 0),
    )
    unaffected_rows = replicate_documents(
        documents, affected_ids.withColumn("copies", F.lit(0))
    )
    if not ambiguous_id_count:
        return unaffected_rows
    join_key = _null_safe_id_key()
    resolved_rows = (
        documents.select(
            join_key, content_digest.alias("kept_mark"), F.struct("*").alias("row")
        )
        .join(
            affected_ids.filter(F.col("kept") > 0).select(join_key), "key", "left_semi"
        )
        .join(
            decisions.select(join_key, "kept_mark"), ["key", "kept_mark"], "left_semi"
        )
        .dropDuplicates(["key", "kept_mark"])
    )
    return unaffected_rows.union(resolved_rows.select("row.*"))


def _null_safe_id_key() -> Column:
    """Wrap `doc_id` in a struct to make a null-safe join key."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("key")
