"""Tests every operator and stage on edge-case rows, conflicting column names and empty tables."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm import corpus
from millrace.llm.decontamination import find_leaks
from millrace.llm.license_scan import find_licenses
from millrace.llm.line_dedup import remove_cross_site_lines
from millrace.llm.mixing import plan_mix
from millrace.llm.near_duplicates import group_near_duplicates
from millrace.llm.quality_classifier import score_quality
from millrace.llm.quality_rules import apply_quality_rules
from millrace.llm.secret_scan import find_secrets
from millrace.llm.toxicity import score_toxicity
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, generate_text

OPERATORS = {
    "toxicity": lambda docs, data_dir: score_toxicity(
        docs, corpus.fit_toxicity_model(docs, data_dir)
    ),
    "quality": lambda docs, data_dir: score_quality(
        docs, corpus.fit_quality_model(docs, data_dir)
    ),
    "secrets": lambda docs, _: find_secrets(docs),
    "tokens": lambda docs, _: corpus.round_trip_token_store(docs),
    "leaks": lambda docs, data_dir: find_leaks(
        docs, corpus.read_corpus_table(docs.sparkSession, data_dir, "benchmark")
    ),
    "lines": lambda docs, _: remove_cross_site_lines(docs, min_sites=2),
    "near_duplicates": lambda docs, _: group_near_duplicates(docs),
    "mixing": lambda docs, _: plan_mix(docs, corpus.cycling_weights).documents,
    "licenses": lambda docs, _: find_licenses(docs),
    "rules": lambda docs, _: apply_quality_rules(docs),
}
JVM_ONLY_OPERATORS = ["secrets", "lines", "mixing", "licenses"]

# Names that the operators use for their own columns, and two that need quoting.
CONFLICTING_COLUMNS = """
    key row score label rank size start site host line lines words removed n_removed kept node
    content leaks secrets copies taken salt group_size origin part party name N_WORDS a.b x`y
""".split()


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1, n % 2) for n in (*range(7), 20, 20, 99)] + [
        (None, 0, 1),
        (-5, None, None),
    ]
    items = [
        (None, generate_text(2, 80)),
        (1, None),
        (2, ""),
        (3, generate_text(4, 30)),
        (3, generate_text(4, 30)),
    ]
    for name, schema, rows in (
        ("labels", "doc_id long, quality int, toxic int", labels),
        ("benchmark", "item_id long, text string", items),
    ):
        make_df(spark, schema, rows).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def with_conflicting_columns(docs):
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_edge_case_row(spark, side_tables, name):
    docs = make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS)
    baseline_df = OPERATORS[name](docs, side_tables)
    expected = baseline_df.collect()
    assert_same_rows(
        [(row.doc_id,) for row in expected], [row[:1] for row in EDGE_CASE_ROWS]
    )
    with_conflicts_df = OPERATORS[name](
        with_conflicting_columns(docs).repartition(3), side_tables
    )
    assert_same_rows(with_conflicts_df.select(*baseline_df.columns), expected)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_table(spark, side_tables, name):
    assert (
        OPERATORS[name](make_df(spark, DOCUMENT_SCHEMA, []), side_tables).collect()
        == []
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_avoid_cross_joins_and_jvm_operators_avoid_python_udfs(
    spark, side_tables, executed, name
):
    OPERATORS[name](
        make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS[:-1]), side_tables
    ).collect()
    plans = "\n".join(executed())
    assert plans and not re.search("CartesianProduct|NestedLoopJoin", plans)
    assert bool(re.search("EvalPython|InArrow|InPandas", plans)) == (
        name not in JVM_ONLY_OPERATORS
    )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_classifier", [row[0] for row in EDGE_CASE_ROWS]),
        ("near_duplicates", [*range(7), None, None, None, 20, -5, 2**63 - 1]),
        ("decontamination", [*range(7), None, None, 20, 20, 20, -5, 2**63 - 1]),
        ("source_mixing", [*range(3, 7), None, None, -5] * 3 + [20] * 4 + [2**63 - 1]),
    ],
)
def test_stage_preserves_columns_of_edge_case_rows(spark, side_tables, name, ids):
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, side_tables)
    assert result_df.dtypes == docs.dtypes
    rows = result_df.collect()
    assert set(rows) <= set(docs.collect())
    assert_same_rows([(row.doc_id,) for row in rows], zip(ids))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_table(spark, side_tables, stage):
    assert (
        stage(spark, make_df(spark, DOCUMENT_SCHEMA, []), side_tables).collect() == []
    )
