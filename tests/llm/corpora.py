"""Small made-up corpora with the odd rows that every corpus operation must bear."""

import random

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "ra", "su", "ti", "vo") for b in ("n", "rel", "sto", "mik", "da", "ped", "lor", "gan")]
SCHEMA = "doc_id long, text string, id long, mark int, name string, key string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def odd_texts(rng: random.Random) -> list:
    return [None, "", " \n\t ", "one", "x" * 3000, "ab " * 1500, prose(rng, 6000), "é ß 漢字 \U0001f600 " * 30]


def table(spark, texts, first_id: int = 0, repeat: int = 2):
    """Rows of ``texts`` with columns whose names clash with those used inside, some rows repeated and one without an id."""
    rows = [(first_id + k, t, 7, 7, "n", "k") for k, t in enumerate(texts)]
    rows += rows[:repeat] + [(None, "no id here but a few words", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
