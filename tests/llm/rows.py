"""Small tables made up for the tests, with the odd rows that real ones hold."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, simhash long, score double, removed string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("ka lo mi ne ru ta vo si".split()) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


def texts(seed: int = 1) -> list[str | None]:
    """Prose, exact and near copies, repeated lines, one very long text, and texts without words."""
    rng = random.Random(seed)
    prose = ["\n".join(sentence(rng, rng.randint(3, 70)) for _ in range(rng.randint(1, 6))) for _ in range(30)]
    line = sentence(rng, 60)
    near = prose[0].split(" ")
    near[len(near) // 2] = "changed"
    long = sentence(rng, 30_000)
    return [*prose, prose[0], prose[0].upper(), " ".join(near), prose[5] + "\n" + line, "x\n" + line + "\ny",
            line.replace(" ", "  ") + " end", long, None, "", " \n\t ", "a", "a b", "É ça va  Straße", "İΣ \x1f x",
            "same same same same same same same"]


def documents(spark, seed: int = 1):
    """Documents with null languages and columns whose names the operators also use inside."""
    rows = [(3 * i + 1, t, None if i % 7 == 0 else "en", 5, None, "x") for i, t in enumerate(texts(seed))]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
