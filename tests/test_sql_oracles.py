"""Queries whose result DuckDB SQL can state, compared on the stored tables."""

import duckdb
import pytest
from conftest import data_dir, rows

from ontoloom.plans import (
    catalogue_jobs,
    inference_jobs,
    pattern_jobs,
    register_jobs,
    validation_jobs,
)

TABLES = ["ontology_triples", "release_triples", "kb_statements", "export_lines", "delivery_manifest",
          "register_records", "code_lists", "permission_holders"]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


VALIDATION_CASES = [
    (validation_jobs.property_values, validation_jobs.PRODUCT_ADMISSION_VALUES_SQL),
    (validation_jobs.shape_targets, validation_jobs.SHAPE_TARGETS_SQL),
    (validation_jobs.datatype_check, validation_jobs.ADMISSION_DATATYPE_FAILURES_SQL),
    (validation_jobs.admission_number_check, validation_jobs.ADMISSION_PATTERN_FAILURES_SQL),
    (validation_jobs.in_list_check, validation_jobs.UNIT_LIST_FAILURES_SQL),
    (validation_jobs.min_length_check, validation_jobs.EMPTY_PRODUCT_NAMES_SQL),
    (validation_jobs.min_count_check, validation_jobs.MIN_COUNT_FAILURES_SQL),
]


@pytest.mark.parametrize("query,sql", VALIDATION_CASES, ids=[c[0].__name__ for c in VALIDATION_CASES])
def test_check_matches_sql(spark, query, sql):
    folder = data_dir("sf0.01")
    got = rows(query(spark, folder))
    exp = sorted(tuple(r) for r in _duck(folder).execute(sql).fetchall())
    assert got == exp


MORE_CASES = [
    (register_jobs.holder_product_counts, register_jobs.HOLDER_PRODUCT_COUNTS_SQL),
    (register_jobs.substance_product_index, register_jobs.SUBSTANCE_PRODUCT_INDEX_SQL),
    (register_jobs.code_label_pivot, register_jobs.CODE_LABEL_PIVOT_SQL),
    (register_jobs.typed_literal_triples, register_jobs.TYPED_LITERAL_TRIPLES_SQL),
    (register_jobs.ingredient_share_check, register_jobs.INGREDIENT_SHARE_CHECK_SQL),
    (validation_jobs.max_count_check, validation_jobs.MAX_COUNT_FAILURES_SQL),
    (validation_jobs.unique_lang_check, validation_jobs.UNIQUE_LANG_FAILURES_SQL),
    (validation_jobs.qualified_min_check, validation_jobs.ENGLISH_NAME_FAILURES_SQL),
    (validation_jobs.language_in_check, validation_jobs.NAME_LANGUAGE_RANGE_SQL),
    (validation_jobs.class_check, validation_jobs.SUBSTANCE_CLASS_FAILURES_SQL),
    (catalogue_jobs.language_pivot, catalogue_jobs.LANGUAGE_PIVOT_SQL),
    (catalogue_jobs.first_value, catalogue_jobs.FIRST_VALUE_SQL),
    (catalogue_jobs.product_hazard_labels, catalogue_jobs.PRODUCT_HAZARD_LABELS_SQL),
    (pattern_jobs.predicate_variable_join, pattern_jobs.PREDICATE_VARIABLE_JOIN_SQL),
    (pattern_jobs.not_exists_filter, pattern_jobs.NOT_EXISTS_FILTER_SQL),
    (pattern_jobs.pattern_join, pattern_jobs.PATTERN_JOIN_SQL),
    (pattern_jobs.optional_match, pattern_jobs.OPTIONAL_MATCH_SQL),
    (inference_jobs.subproperty_inference, inference_jobs.SUBPROPERTY_INFERENCE_SQL),
    (inference_jobs.delete_insert_update, inference_jobs.DELETE_INSERT_UPDATE_SQL),
    (inference_jobs.annotation_rewrite, inference_jobs.ANNOTATION_REWRITE_SQL),
    (inference_jobs.insert_new_triples, inference_jobs.INSERT_NEW_TRIPLES_SQL),
]


@pytest.mark.parametrize("query,sql", MORE_CASES, ids=[c[0].__name__ for c in MORE_CASES])
def test_more_queries_match_sql(spark, query, sql):
    folder = data_dir("odd")
    got = [tuple(_norm(v) for v in r) for r in rows(query(spark, folder))]
    exp = sorted(tuple(_norm(v) for v in r) for r in _duck(folder).execute(sql).fetchall())
    assert got == exp


def test_class_catalogue_matches_sql_cell_by_cell(spark):
    folder = data_dir("odd")
    got = [tuple(r) for r in catalogue_jobs.class_catalogue(spark, folder).collect()]
    exp = sorted(tuple("" if v is None else v for v in r)
                 for r in _duck(folder).execute(catalogue_jobs.CLASS_CATALOGUE_SQL).fetchall())
    assert got == exp
