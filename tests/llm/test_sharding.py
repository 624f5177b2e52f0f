import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_rows,
    uses_python_udf,
    table,
)
from tests.support import setting
from tillflow.llm import queries
from tillflow.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    shard_for_key,
    write_shards,
)

NUM_KEYS = 60_000


def measure_shard_movement(spark, old_weights, new_weights):
    movement_df = (
        spark.range(NUM_KEYS)
        .groupBy(
            shard_for_key("id", old_weights).alias("old"),
            shard_for_key("id", new_weights).alias("new"),
        )
        .count()
    )
    assert not uses_python_udf(movement_df)
    return {(old, new): count / NUM_KEYS for old, new, count in movement_df.collect()}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_is_proportional_to_weights(spark):
    weights = {0: 1, 1: 2, 5: 5, 6: 0}
    assert measure_shard_movement(spark, weights, weights) == pytest.approx(
        {(0, 0): 1 / 8, (1, 1): 2 / 8, (5, 5): 5 / 8}, abs=0.01
    )


@pytest.mark.parametrize(
    ("after", "changed", "share"),
    [
        (uniform_shard_weights(5), 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, 1, 1 / 4),
        ({0: 1, 1: 1, 2: 3, 3: 1}, 2, 1 / 4),
    ],
    ids=["added", "removed", "heavier"],
)
def test_resharding_moves_minimal_keys_only_to_or_from_changed_shard(
    spark, after, changed, share
):
    moved_fractions = {
        shard_pair: fraction
        for shard_pair, fraction in measure_shard_movement(
            spark, uniform_shard_weights(4), after
        ).items()
        if shard_pair[0] != shard_pair[1]
    }
    assert all(changed in shard_pair for shard_pair in moved_fractions)
    assert sum(moved_fractions.values()) == pytest.approx(share, abs=0.01)


def test_edge_case_rows_are_assigned_shard_and_slot(spark):
    docs = [*enumerate(EDGE_CASE_TEXTS), *[(None, "a")] * 30, *[(3, "b")] * 30]
    rows = assign_shards(
        table(spark, DOCS_SCHEMA, docs, ["shard", "slot", "rows"]),
        uniform_shard_weights(3),
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(docs)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {doc_id for doc_id, _ in docs}
    )
    assert_contiguous_slots(rows)
    assert (
        assign_shards(table(spark, DOCS_SCHEMA, []), uniform_shard_weights(3)).collect()
        == []
    )


def test_write_shards_sorts_rows_by_slot(spark, tmp_path):
    docs_df = spark.range(500).toDF("doc_id")
    weights = {0: 1, 1: 3}
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_shards(docs_df, tmp_path / "out", weights)
    files = sorted((tmp_path / "out").glob("shard=*/*.parquet"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert written_ids == [
        row.doc_id
        for row in assign_shards(docs_df, weights).orderBy("shard", "slot").collect()
    ]


def test_shard_assignment_builds_corpus_manifest(spark, corpus):
    rows = queries.shard_assignment(spark, corpus).collect()
    encoded_texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_rows(corpus, "documents")
    }
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }
    assert {row.doc_id: (row["size"], row.text_crc32) for row in rows} == expected
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots(rows)
