"""Small synthetic corpora for tests."""

from collections import Counter
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakesteward.sources.dataset import create_literal_df

SYLLABLES = "ka lo mi ne su ta ré ño ße 語 or an".split()

# Names that collide with the operators' temporary columns.
CONFLICTING_COLUMNS = "row ordinal variant node at range origin lot point id left measures routes a.b".split()


def prose(random: Random, words: int) -> str:
    return " ".join(
        "".join(random.choices(SYLLABLES, k=random.randint(1, 3))) for _ in range(words)
    )


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_literal_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def to_multiset(rows, *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def generate_corpus_with_duplicates(seed: int) -> list[tuple]:
    """Generate exact duplicates, near-duplicates, shared passages, periodic text and edge cases."""
    random = Random(seed)
    shared_passage = prose(random, 70)
    duplicate_text = prose(random, 120)
    texts = [
        None,
        "",
        " \t\n",
        "short",
        "a " * 2500,
        "b a " * 900,
        "x " + "b a " * 700,
        "é" * 300,
    ]
    texts += [duplicate_text] * 12 + [
        duplicate_text.replace(" ", "\n\t "),
        "\0" * 150,
        "\0" * 120 + "z",
    ]
    texts += [
        f"{prose(random, 30)} {shared_passage} {prose(random, 30)}" for _ in range(25)
    ]
    texts += [
        f"{passage} between {passage}"
        for passage in (prose(random, 60), prose(random, 25))
    ]
    for _ in range(10):
        words = duplicate_text.split()
        words[random.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += [prose(random, random.randint(1, 200)) for _ in range(20)]
    random.shuffle(texts)
    rows = [(3 * index - 20, text) for index, text in enumerate(texts)]
    duplicate_row = (1000, prose(random, 90))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, shared_passage),
        (2**62, prose(random, 40_000) + " " + duplicate_text),
    ]


def deduplicate_and_sort_by_id(rows: list[tuple]) -> list[tuple]:
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
