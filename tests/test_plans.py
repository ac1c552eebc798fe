"""Physical-plan properties: no Python outside the Turtle decoder, no
cartesian products, and constant predicates pushed into the scans."""

import re

import pytest
from conftest import data_dir

from ontoloom.plans import catalogue_jobs, export_jobs, inference_jobs, pattern_jobs, register_jobs, validation_jobs

LAZY_QUERIES = [
    inference_jobs.graph_union, inference_jobs.triple_count, inference_jobs.inverse_inference,
    inference_jobs.delete_insert_update, pattern_jobs.triple_pattern_match, pattern_jobs.pattern_join,
    pattern_jobs.predicate_variable_join, pattern_jobs.not_exists_filter, pattern_jobs.has_triple_filter,
    pattern_jobs.solution_filter, pattern_jobs.bind_value, pattern_jobs.project_solutions,
    pattern_jobs.construct_triples, pattern_jobs.hazard_statements_extract, pattern_jobs.combined_codes_split,
    export_jobs.product_type_triples, export_jobs.null_token_normalize, export_jobs.export_row_quarantine,
    export_jobs.delivery_audit, export_jobs.distinct_products_approx, register_jobs.iri_mint,
    register_jobs.holder_product_counts, register_jobs.typed_literal_triples, register_jobs.indication_catalogue,
    register_jobs.substance_product_index, register_jobs.code_label_pivot, catalogue_jobs.language_pivot,
    catalogue_jobs.product_hazard_labels, catalogue_jobs.dangling_references, catalogue_jobs.term_display_text,
    validation_jobs.constraint_table,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert bad not in plan


def test_predicate_filter_reaches_the_scan(spark):
    plan = _plan(pattern_jobs.triple_pattern_match(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(p), EqualTo(p,https://ppp.example.org/permissionHolder)]" in plan


def test_projection_is_pruned_at_the_scan(spark):
    plan = _plan(register_jobs.iri_mint(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:string>" in plan


def test_crop_pest_pairs_are_not_shuffled_for_each_product(spark):
    """Products are dealt once before their pairs are formed; after that only counts of pairs move."""
    plan = register_jobs.crop_pest_coverage(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(culture_key" in plan
    assert not re.search(r"hashpartitioning\(id#\d+, (culture|pest)_key", plan)
