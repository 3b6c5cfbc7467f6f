"""End-to-end tests that each pipeline stage's output feeds the next stage."""

from collections import Counter

import corpus_pipeline
from millrace import cli
from millrace.llm.__main__ import COMMANDS
from millrace.llm.corpus import read_corpus_table
from millrace.llm.token_store import read_token_store
from millrace.sources.workspace import materialize
from tests.llm.test_near_duplicates import brute_force_deduplicate


def test_pipeline_stages_end_to_end(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir)
    snapshots = [sorted(docs.collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        snapshots.append(sorted(docs.collect()))
    raw, filtered, deduplicated, decontaminated, mixed = snapshots
    assert (
        set(raw) > set(filtered) > set(deduplicated) > set(decontaminated) > set(mixed)
    )

    labels = read_corpus_table(spark, sample_dir, "labels").toPandas()
    retention_rate = (
        labels["doc_id"]
        .isin([row.doc_id for row in filtered])
        .groupby(labels["quality"])
        .mean()
    )
    assert retention_rate[0] < 0.15 and retention_rate[1] > 0.99
    groups = brute_force_deduplicate([row.text for row in filtered], 5, 80)
    assert deduplicated == [
        row for row, (*_, is_canonical) in zip(filtered, groups) if is_canonical
    ]
    items = [
        row.text for row in read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    assert not any(item in row.text for row in decontaminated for item in items)
    assert (
        len(decontaminated) > 0.95 * len(deduplicated)
        and 1 < max(Counter(mixed).values()) <= 3
    )

    result = corpus_pipeline.run(spark, sample_dir).orderBy("start").collect()
    assert [row.doc_id for row in result] == [row.doc_id for row in mixed]
    assert read_token_store(spark, result[0].store).count() == len(mixed)


def test_cli_runs_query(spark, sample_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert len(COMMANDS["run"]) == 10
    cli.main(["run", "secret_report", f"--data-dir={sample_dir}", "--rows=1"], COMMANDS)
    assert "base_sha256" in capsys.readouterr().out
