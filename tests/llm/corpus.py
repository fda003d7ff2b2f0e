"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Edge cases for tokenizers and scanners: unusual whitespace, combining marks, non-Latin scripts, special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "\n\n \t\r\n",
    "two  blanks,\ttab \n line\u00a0 no-break\u3000 wide\u2003\u0085 end ",
    "It's we'll I'M 'quoted' don't 's",
    "cafe\u0301 caf\u00e9 \u0301start ΟΔΥΣΣΕΥΣ İstanbul ẞ ǅ",
    "漢字かな交じり文。 한국어 עברית 😀👍🏽 \U0001d54f \x00\x1f \ufeff \U00010000",
    "before<|endoftext|>after  <|endoftext|> <|startoftext|><|ENDOFTEXT|> </w>",
    "12345 3.14 ½ ٣ aaaaaaaaaaaaaaaaa !!!!!!!!!",
]
# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = "id a b root content position lines row document token address pattern best page lot dot.ted".split()
CLASHING_NAMES += ["with blank", "_salt", "value", "size"]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``. IDs start at 0 by default."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3, "doc_id")


def embeddings(
    spark: SparkSession, vectors: Iterable, ids: Sequence[int | None] | None = None
) -> DataFrame:
    column = pa.array(list(vectors), pa.list_(pa.float32()))
    ids = range(len(column)) if ids is None else ids
    return spark.createDataFrame(
        pa.table({"vec_id": pa.array(ids, pa.int64()), "embedding": column})
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in dict.fromkeys([*CLASHING_NAMES, *extra_names])
        ]
    )


def keeps_clashing_columns(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def collect_by_id(df: DataFrame, column: str) -> list:
    """Collect one column's values, ordered by ``doc_id``."""
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("aeioubcdklmnprst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for position, word in zip(
        rng.sample(range(len(words)), num_edits), random_words(rng, num_edits)
    ):
        words[position] = word
    return " ".join(words)


def smallest_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted([components[a], components[b]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    roots = {
        id(members): min(members)
        for members in {
            id(members): members for members in components.values()
        }.values()
    }
    return {node: roots[id(members)] for node, members in components.items()}


def brute_force_clusters(
    items: Sequence, is_similar: Callable[[object, object], bool]
) -> list[int]:
    """Compare all pairs for similarity and return, for each item, the lowest index in its connected component."""
    indices = range(len(items))
    edges = (
        (a, b) for a, b in combinations(indices, 2) if is_similar(items[a], items[b])
    )
    return list(smallest_reachable(indices, edges).values())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
