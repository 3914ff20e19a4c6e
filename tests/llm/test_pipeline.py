"""Tests for each corpus pipeline stage and for properties shared by all corpus queries."""

import inspect
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
import tremorcast
from tests.helpers import (
    assert_rows,
    losing_executors,
    recording_plans,
    collect_rows,
    sql_rows,
)
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import assert_well_packed, expected_pieces
from tests.llm.test_simhash import reference_near_duplicates
from tremorcast.llm import queries

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
    and function is not queries.standard_quality_model
]


def test_each_stage_processes_previous_output_under_executor_loss(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "fresh_folder", lambda _: tmp_path)
    with losing_executors(spark):
        packed = corpus_pipeline.run(spark, small_data).collect()
    accepted, exact_deduped, near_deduped, mixed = (
        collect_rows(spark.read.parquet(f"{tmp_path}/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )

    label_query = (
        "SELECT documents.* FROM documents JOIN labels USING (doc_id) WHERE quality = "
    )
    assert set(sql_rows(small_data, f"{label_query} 1")) <= set(accepted)
    assert not set(sql_rows(small_data, f"{label_query} 0")) & set(accepted)
    assert_rows(
        exact_deduped,
        {row[1].encode().lower(): row for row in sorted(accepted)}.values(),
    )
    canonical_ids = {row[2] for row in reference_near_duplicates(exact_deduped)}
    assert_rows(near_deduped, [row for row in exact_deduped if row[0] in canonical_ids])

    def count_words_by_source(rows):
        return sum((Counter({row[3]: len(row[1].split())}) for row in rows), Counter())

    max_doc_words = max(len(row[1].split()) for row in near_deduped)
    assert set(mixed) < set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert count_words_by_source(mixed) == pytest.approx(
        reference_targets(count_words_by_source(near_deduped)), abs=max_doc_words / 2
    )
    assert_rows(
        [row[:4] for row in packed], [row[:4] for row in expected_pieces(mixed, 2048)]
    )
    assert_well_packed(packed, 2048)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_subset_of_edge_case_input(
    spark, small_data, odd_documents, name, stage
):
    result = stage(spark, odd_documents, small_data)
    assert result.dtypes == odd_documents.dtypes
    assert set() < set(collect_rows(result)) <= set(collect_rows(odd_documents))


def test_all_queries_handle_empty_tables(spark, small_data, tmp_path):
    for name in ("documents", "labels", "embeddings"):
        empty_table = pq.read_schema(f"{small_data}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: query(spark, str(tmp_path)).collect(),
            [*QUERIES, corpus_pipeline.run],
        )
        assert list(results) == [[]] * 11


@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.license_scan, queries.source_mixing]
)
def test_plans_have_no_python_udfs_or_cartesian_products(spark, small_data, query):
    with recording_plans(spark) as plans:
        query(spark, small_data).collect()
    assert plans and not [
        plan
        for plan in plans
        if re.search("EvalPython|InPandas|InArrow|Cartesian", plan)
    ]


def test_other_library_modules_do_not_import_llm_package():
    non_llm_paths = [
        path
        for path in Path(tremorcast.__file__).parent.rglob("*.py")
        if path.parent.name != "llm"
    ]
    assert not [
        path
        for path in non_llm_paths
        if re.search(r"import.*\bllm\b|\.llm\b", path.read_text())
    ]
