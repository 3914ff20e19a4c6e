"""Test source mixing against reference targets computed by iterative budget redistribution."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, collect_rows
from tremorcast.llm import mixing, queries

SOURCES_SCHEMA = "source string, source_size long, weight double"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        scale = budget / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if scale * weight > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_meets_targets(mixed_rows):
    by_source = defaultdict(list)
    for row in mixed_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-4, abs=0.5
        )
        abs_error = abs(sum(row.copies * row.size for row in rows) - target)
        assert abs_error <= max(row.size for row in rows) / 2


def test_query_meets_every_source_target(spark, medium_data):
    mixed_rows = queries.source_mixing(spark, medium_data).collect()
    assert_meets_targets(mixed_rows)
    assert all(row.taken == row.copies * row.size for row in mixed_rows)


def test_mixing_edge_case_rows_is_independent_of_partitioning(
    odd_documents, odd_rows, as_on_a_cluster
):
    mixed_df = queries.standard_mix(odd_documents)
    sizes = [
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in odd_rows
    ]
    assert_rows(mixed_df.select("doc_id", "size"), sizes)
    assert_meets_targets(mixed_df.collect())
    assert_rows(queries.standard_mix(odd_documents.repartition(2, "text")), mixed_df)


def test_redistributes_excess_budget_only_to_sources_with_positive_weight(table):
    rows = [
        ("a", 10, 5),
        ("b", 40, 3),
        ("c", 100, 1),
        ("d", 0, 9),
        ("e", 50, 0),
        ("f", 0, None),
    ]
    targets_df = mixing.with_targets(table(rows, SOURCES_SCHEMA), 0.75, 2).select(
        "source", "target"
    )
    assert_rows(targets_df, zip("abcdef", [20.0, 80.0, 50.0, 0.0, 0.0, 0.0]))


@pytest.mark.parametrize("size_power", [0, 1])
def test_rates_follow_one_exponential_tilt_per_source_for_extreme_targets(
    spark, table, caplog, size_power
):
    doc_sizes_df = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "1 + id * id % 997 AS size"
    )
    target_ratio = F.lit([0.001, 0.8, 1.995])[F.col("source").cast("int")]
    targets_df = mixing.compute_source_sizes(doc_sizes_df).withColumn(
        "target", target_ratio * F.col("source_size")
    )
    tilt = F.when(
        F.col("rate").between(1e-200, 1.999), F.log("rate") / F.pow("size", size_power)
    )
    summary_df = (
        mixing.mix(doc_sizes_df, targets_df, 2, size_power=size_power)
        .groupBy("source")
        .agg(
            F.max(tilt) - F.min(tilt),
            F.sum(F.col("rate") * F.col("size") / F.col("target")),
        )
    )
    assert [row[1:] for row in collect_rows(summary_df)] == [
        pytest.approx((0, 1), abs=2e-3)
    ] * 3
    assert "not converged" not in caplog.text


def test_resampling_repeats_documents_by_copy_count(corpus, table):
    documents = corpus(["a", "b", "c"])
    resampled_df = mixing.resample_documents(
        documents, table([(0, 0), (1, 1), (2, 2)], "doc_id long, copies int")
    )
    assert resampled_df.columns == documents.columns
    assert_rows(
        resampled_df.select("text", "copies"), [(text, "copies") for text in "bcc"]
    )
