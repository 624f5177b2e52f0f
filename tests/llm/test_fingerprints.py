import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, uses_python_udf, table, split_words
from tillflow.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_versions,
    fingerprint,
    fingerprint_difference,
    find_paragraphs_by_digest,
)

PAIRS_SCHEMA = "old string, new string"


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def paragraph_set(text):
    return {line for line in (text or "").split("\n") if split_words(line)}


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = random.Random(5)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS] + [
        ("a", "b")
    ] * 2
    pairs += [
        tuple(make_paragraphs(rng.choices(range(size + 1), k=size)) for _ in "ab")
        for size in range(150)
    ]
    pairs += [(make_paragraphs(range(20_000)), make_paragraphs(range(8_000, 25_000)))]
    diff_df = compare_versions(
        table(spark, PAIRS_SCHEMA, pairs, ["removed", "likeness"]), "old", "new"
    )
    paragraph_columns = {
        "removed": find_paragraphs_by_digest("old", "removed"),
        "added": find_paragraphs_by_digest("new", "added"),
    }
    rows = diff_df.withColumns(paragraph_columns).collect()
    assert len(rows) == len(pairs) and not uses_python_udf(diff_df)
    for row in rows:
        old, new = paragraph_set(row.old), paragraph_set(row.new)
        assert (sorted(row.removed), sorted(row.added)) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)


def test_table_width_scales_with_diff_size_not_text_size(spark):
    pairs = [
        (make_paragraphs(range(5_000)), make_paragraphs(range(shift, 5_000 + shift)))
        for shift in (1, 500)
    ]
    small_diff, large_diff = (
        compare_versions(table(spark, PAIRS_SCHEMA, pairs), "old", "new")
        .orderBy("width")
        .collect()
    )
    assert (small_diff.width, len(small_diff.removed), len(large_diff.removed)) == (
        DEFAULT_WIDTH,
        1,
        500,
    )
    assert 3 * large_diff.width > 1_000
    assert small_diff.old_fingerprint.count(";") <= 3 * DEFAULT_WIDTH + 1


def test_fingerprints_decode_small_diffs_and_flag_large_diffs_as_incomplete(spark):
    pairs = [
        (0, make_paragraphs(range(99)), make_paragraphs(range(100))),
        (1, make_paragraphs(range(99)), "other"),
        (2, None, ""),
    ]
    fingerprints_df = table(spark, f"at int, {PAIRS_SCHEMA}", pairs).withColumns(
        {column: fingerprint(column) for column in ("old", "new")}
    )
    diffs = dict(
        fingerprints_df.select("at", fingerprint_difference("old", "new")).collect()
    )
    assert (
        diffs[0].complete,
        len(diffs[0].added),
        diffs[0].removed,
        diffs[0].likeness,
    ) == (True, 1, [], 0.99)
    assert (diffs[1].complete, diffs[1].likeness, diffs[2].likeness) == (
        False,
        None,
        1.0,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compare_versions(table(spark, PAIRS_SCHEMA, []), "old", "new").collect() == []
    )
