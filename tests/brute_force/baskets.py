from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

from tests.brute_force import values as v


def product_copurchase_rank(data):
    weights = defaultdict(Counter)
    for items in v.group_by(
        data.rows("shop_items"), lambda item: item["order_id"]
    ).values():
        for product, neighbour in permutations(
            {item["product_id"] for item in items} - {None}, 2
        ):
            weights[product][neighbour] += 1
    weighted_degree = {
        product: neighbours.total() for product, neighbours in weights.items()
    }
    scores = {product: 1 / len(weights) for product in weights}
    for _ in range(20):
        scores = {
            product: 0.15 / len(weights)
            + 0.85
            * sum(
                scores[neighbour] * weight / weighted_degree[neighbour]
                for neighbour, weight in neighbours.items()
            )
            for product, neighbours in weights.items()
        }
    return [
        (product, len(weights[product]), weighted_degree[product], scores[product])
        for product in weights
    ]
