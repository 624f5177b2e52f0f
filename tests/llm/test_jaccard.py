import random
from itertools import accumulate, combinations

import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    read_rows,
    table,
    split_words,
)
from tillflow.llm import queries
from tillflow.llm.jaccard import JaccardJoin


def brute_force_jaccard_join(docs, shingle_size=5, percent=80):
    """Return each document's ID, distinct shingle count, connected component ID and degree by comparing all pairs."""
    shingle_sets = []
    for _, text in docs:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
            }
        )
    components = [{i} for i in range(len(docs))]
    degrees = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        smaller, larger = sorted((shingle_sets[a], shingle_sets[b]), key=len)
        if smaller and 100 * len(smaller) >= percent * len(larger):
            overlap = len(smaller & larger)
            if 100 * overlap >= percent * (len(smaller) + len(larger) - overlap):
                degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
                if components[a] is not components[b]:
                    for member in (merged := components[a] | components[b]):
                        components[member] = merged
    component_ids = [
        min((docs[i][0] for i in component if docs[i][0] is not None), default=None)
        for component in components
    ]
    return sort_rows(
        zip(
            [doc_id for doc_id, _ in docs],
            map(len, shingle_sets),
            component_ids,
            degrees,
        )
    )


def generate_near_duplicates(seed):
    """Generate texts near the similarity threshold: chained edits, templates, sliding windows and shared boilerplate."""
    rng = random.Random(seed)
    boilerplate = generate_text(rng, 40)
    texts = [
        f"{boilerplate} {generate_text(rng, rng.randrange(12))}" for _ in range(60)
    ]
    for length in (3, 6, 12, 30, 60, 60, 150, 400):
        variants = [generate_text(rng, length).split()]
        for _ in range(35):
            words = list(rng.choice(variants))
            i = rng.randrange(len(words) + 1)
            words[i : i + rng.randrange(2)] = generate_text(
                rng, rng.randrange(3), vocabulary=4
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    source_words = generate_text(rng, 400).split()
    texts += [" ".join(source_words[i : i + 100]) for i in range(0, 300, 8)]
    texts += [generate_text(rng, rng.randrange(60), vocabulary=2) for _ in range(80)]
    texts += [text.upper().replace(" ", "\t\n") for text in rng.sample(texts, 20)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(tile_shingles=2_000), JaccardJoin(words=2, percent=55)],
    ids=["small tiles", "loose"],
)
def test_components_and_degrees_match_brute_force(spark, join):
    long_text = generate_text(random.Random(9), 60_000)
    docs = generate_near_duplicates(join.words) + list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                f"{long_text} end",
                "É b",
                "é b",
            ],
            1_000,
        )
    )
    docs += [
        docs[0],
        docs[0],
        (None, docs[1][1]),
        (None, "all alone"),
        (2, "one key, another text"),
    ]
    components_df = join.components(
        table(spark, DOCS_SCHEMA, docs, ["size", "digest", "id", "component_id"])
    )
    assert sort_rows(components_df.collect()) == brute_force_jaccard_join(
        docs, join.words, join.percent
    )


def test_deduplicate_keeps_one_row_per_component_with_inclusive_threshold(spark):
    nine_words = "a b c d e f g h i"
    ten_words = "p q r s t u v w x y"
    docs = [
        (5, nine_words),
        (3, nine_words[:-2]),
        (3, nine_words[:-2]),
        (7, ten_words),
        (8, ten_words[:-4]),
        (10, None),
        (11, ""),
        (12, ""),
    ]
    deduplicated_df = JaccardJoin().deduplicate(
        table(spark, DOCS_SCHEMA, docs, ["digest", "first"])
    )
    assert deduplicated_df.columns == ["doc_id", "text", "digest", "first"]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        3,
        7,
        8,
        10,
        11,
        12,
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(table(spark, DOCS_SCHEMA, [])).collect() == []


def test_corpus_components_match_brute_force(spark, corpus):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(corpus, "documents")]
    assert sort_rows(
        queries.near_duplicate_components(spark, corpus).collect()
    ) == brute_force_jaccard_join(docs)


def test_deduplicate_large_cluster_prunes_tile_pairs_and_preserves_components(
    spark, monkeypatch
):
    rng = random.Random(8)
    base_words = generate_text(rng, 300).split()

    def replace_random_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            generate_text(rng, 1, 10**9) if i in positions else word
            for i, word in enumerate(words)
        ]

    # Mix near-duplicates, borderline variants on both sides of the threshold, and a chain of increasingly distant edits.
    variants = [replace_random_words(base_words, 2) for _ in range(500)] + [
        replace_random_words(base_words, rng.randrange(5, 9)) for _ in range(12)
    ]
    variants += accumulate([3] * 5, replace_random_words, initial=base_words)
    docs = list(enumerate(map(" ".join, variants)))
    input_counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(join, tiles_df, pairs_df):
        input_counts.append((tiles_df.count(), pairs_df.count()))
        return original_verified(join, tiles_df, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    deduplicated_df = JaccardJoin(tile_shingles=4_000).deduplicate(
        table(spark, DOCS_SCHEMA, docs)
    )
    assert (
        sorted(row.doc_id for row in deduplicated_df.collect())
        == sorted({row[2] for row in brute_force_jaccard_join(docs)})
        != [0]
    )
    tile_counts, pair_counts = zip(*input_counts)
    assert max(tile_counts) > 60 and sum(pair_counts) < 12 * max(tile_counts)


def test_deduplicate_many_clusters_matches_brute_force(spark):
    docs = generate_near_duplicates(6)
    deduplicated_df = JaccardJoin(tile_shingles=600).deduplicate(
        table(spark, DOCS_SCHEMA, docs, ["crowd", "tile"])
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {row[2] for row in brute_force_jaccard_join(docs)}
    )
