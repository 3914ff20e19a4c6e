"""Test exact deduplication against SQL and an in-memory reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_rows
from tremorcast.llm import exact_dedup, queries
from tremorcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0]), reverse=True):
        groups[(row[1] or "").encode().lower()].append(row)
    return groups


@pytest.fixture(params=["unsalted", "salted"])
def either_way(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(exact_dedup, "_SAMPLED_SHARE", 1.0)
        monkeypatch.setattr(exact_dedup, "_PARTITIONS_PER_SALT", 1)


def test_query_matches_sql(spark, medium_data):
    assert_matches_sql(
        queries.exact_dedup(spark, medium_data), medium_data, queries.EXACT_DEDUP_SQL
    )


def test_find_duplicates_labels_every_edge_case_row(
    odd_documents, odd_rows, either_way
):
    expected = [
        (
            row[0],
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(content).hexdigest(),
        )
        for content, group in reference_duplicate_groups(odd_rows).items()
        for rank, row in enumerate(group)
    ]
    assert_rows(find_exact_duplicates(odd_documents), expected)


def test_keeps_one_row_per_text_and_preserves_columns(odd_documents, odd_rows):
    deduped_df = drop_exact_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert_rows(
        deduped_df.select(deduped_df.columns[:3]),
        [group[0] for group in reference_duplicate_groups(odd_rows).values()],
    )


def test_hash_collisions_do_not_merge_distinct_texts(corpus, monkeypatch, either_way):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda content: F.length(content).cast("string")
    )
    result_df = find_exact_duplicates(corpus("abc" * 20), keep_largest_id=False).drop(
        "text_sha256"
    )
    assert_rows(result_df, [(i, i % 3, 20, i < 3) for i in range(60)])


def test_salting_splits_hot_key_across_groups(spark):
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    documents = spark.range(30_000, numPartitions=32).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    groups_df = exact_dedup._build_salted_groups(
        documents, F.lower, keep_largest_id=True
    )
    assert groups_df.agg(F.max("size")).first()[0] <= 10_000 / 8 + 1
    hot_key_groups = (
        find_exact_duplicates(documents)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
    )
    assert_rows(
        hot_key_groups.count(),
        [(29_997, 10_000, True, 1), (29_997, 10_000, False, 9_999)],
    )
