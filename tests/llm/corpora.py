"""Helpers for building small test corpora. All words, addresses and credentials are synthetic."""

import random
from collections.abc import Hashable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row digest size item tokens owner shared score rejected spans start end features candidates
    secrets leaks kept draw group doc variant cuts base learned words bucket payload node lot rank""".split()

SYLLABLES = {
    "north": "th er an ing on the wh st ed ly".split(),
    "south": "ción ue ez ra ño os ga mente ll ía".split(),
    "east": "sch ein ung keit ber lich pf tz au ü".split(),
    "script": "ст но ов ен ра ко ли по ше ж".split(),
}


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, language: str = "north") -> str:
    return " ".join(words(rng, count, language))


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for pos in rng.sample(range(len(tokens)), count):
        tokens[pos] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Iterable[tuple], **columns: list
) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, or from plain texts with ids assigned from 0."""
    pairs = [
        entry if isinstance(entry, tuple) else (i, entry)
        for i, entry in enumerate(texts)
    ]
    table = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(table)).repartition(2)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def shingles(tokens: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def find_connected_components(neighbors: Mapping[Hashable, Iterable[Hashable]]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack.extend(neighbors[node])
    return components
