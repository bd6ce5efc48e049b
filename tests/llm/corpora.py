"""Helpers for building small test corpora from a synthetic vocabulary."""

import random
from collections import Counter
from itertools import product

from gaugeflow.session import create_small_dataframe

_SYLLABLES = "ba de ki lo mu ná ße to vi za re sho".split()
VOCABULARY = [
    "".join(parts) for count in (1, 2, 3) for parts in product(_SYLLABLES, repeat=count)
]
_WEIGHTS = [1 / (rank + 3) for rank in range(len(VOCABULARY))]

# Names that operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "a b bucket count digest group id kept key label length part place shard size span spans body "
    "start text_hash value words width quality_score toxicity_score personal_data component_id"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(VOCABULARY, _WEIGHTS, k=count)


def generate_text(rng: random.Random, num_words: int) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(
        word + sep for word, sep in zip(words(rng, num_words), separators)
    ).strip()


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` random words in ``text`` with random out-of-vocabulary words."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = "".join(rng.choices("cfgjpqwxy", k=8))
    return " ".join(tokens)


def table(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a repartitioned DataFrame with extra columns to expose column name collisions."""
    df = create_small_dataframe(spark, rows, schema).repartition(partitions)
    extras = (
        f"'extra' AS `{name}`"
        for name in COLLIDING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.selectExpr("*", *extras)


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))
