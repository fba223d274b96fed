"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ru", "ten", "sa"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


def texts(seed: int = 7) -> list[str | None]:
    """Plain texts, exact and near copies, white-space variants, empties, nulls and a very long text."""
    rng = random.Random(seed)
    plain = [sentence(rng, rng.randint(60, 200)) for _ in range(12)]
    near = [p + " " + sentence(rng, 1) for p in plain[:4]]
    return [*plain, *near, plain[0], plain[0], plain[1].replace(" ", "\n\t", 3), None, "", " \n ", "one", "Ünï códe ßtraße",
            sentence(rng, 20_000), "again and again " * 40, *([plain[2]] * 30)]


def rows(values: list[str | None]) -> list[tuple]:
    """Ids are dealt out of order, so that the smallest id is not the first row."""
    ids = list(range(len(values)))
    random.Random(1).shuffle(ids)
    return [(i, t, None, "s", None) for i, t in zip(ids, values)]


def documents(spark, values: list[str | None] | None = None):
    return spark.createDataFrame(rows(texts() if values is None else values), SCHEMA)
