import random

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, read_rows, table
from tests.llm.test_jaccard import brute_force_jaccard_join
from tests.llm.test_quality_rules import compute_expected_counts
from tests.test_lost_executors import simulate_executor_loss
from tillflow.llm import tables

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle outputs and cached data before each table write."""
    original_write = tables._written

    def write_after_executor_loss(df, output_dir):
        simulate_executor_loss(spark)
        return original_write(df, output_dir)

    monkeypatch.setattr(tables, "_written", write_after_executor_loss)


def test_each_stage_consumes_previous_stage_output(spark, corpus, losing_executors):
    sample_rows = [tuple(doc.values()) for doc in read_rows(corpus, "documents")]
    input_rows = (
        sample_rows
        + sample_rows[:40]
        + [
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS, 5_000)
        ]
    )
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, input_rows, ["kept", "n_words", "document"]
    )
    results = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = tables.stored(stage(spark, docs_df, corpus))
        results.append(docs_df.collect())
    raw, resampled, filtered, deduplicated, packed = results

    assert set(raw) > set(resampled) > set(filtered) > set(deduplicated)
    assert deduplicated[0].asDict().keys() == raw[0].asDict().keys()
    high_quality_ids, low_quality_ids = (
        {
            label["doc_id"]
            for label in read_rows(corpus, "labels")
            if label["quality"] == quality
        }
        for quality in (1, 0)
    )
    assert len(high_quality_ids & {row.doc_id for row in resampled}) > 0.95 * len(
        high_quality_ids
    )
    assert len(filtered) > 0.9 * len(resampled) and not any(
        compute_expected_counts(row.text)[-1] for row in filtered
    )
    assert not low_quality_ids & {row.doc_id for row in filtered}
    component_ids = {
        component_id
        for _, _, component_id, _ in brute_force_jaccard_join(
            [row[:2] for row in filtered]
        )
    }
    assert sorted(row.doc_id for row in deduplicated) == sorted(component_ids)
    assert {row.doc_id for row in packed} == component_ids


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.keep_resampled, [None, 2, 3, 3, 4]),
        (corpus_pipeline.keep_within_rules, [None, 3, 3, 4]),
        (corpus_pipeline.keep_one_per_group, [0, 1, 2, 3, 4]),
        (corpus_pipeline.pack, [None, 0, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, stage, staying):
    rng = random.Random(6)
    normal_text = generate_text(rng, 80)
    long_text = generate_text(rng, 100_000)
    rows = [
        (0, None),
        (1, ""),
        (2, "too short"),
        (3, normal_text),
        (3, normal_text),
        (None, normal_text),
        (4, long_text, "en"),
    ]
    table(spark, "doc_id bigint, quality int", [(None, 1), (3, None)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, rows, ["kept", "digest", "document", "piece", "a.b"]
    )
    result_df = stage(spark, docs_df, str(tmp_path))
    if stage is corpus_pipeline.pack:
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.columns == docs_df.columns
    assert [row.doc_id for row in result_df.orderBy("doc_id").collect()] == staying


def test_empty_input_returns_no_sequences(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, "doc_id bigint, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
