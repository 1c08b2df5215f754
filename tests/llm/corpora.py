"""Small test corpora. All words and texts are synthetic."""

import random
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitwright.sources.small_tables import create_local_df

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi zo ßé ñu".split()
VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(VOCABULARY))))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\x00",
    "\U0001d518 İ\xa0ß",
    "a" * 3000,
    "ab " * 900,
]
# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """address chance component_id content copies copy_no digest first_id host keep_id
    kept key label load n node path paths salt score sender size slice tile tokens toxic weight
    a.b""".split()
)


def words(rng: random.Random, n_words: int) -> list[str]:
    return rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random text as capitalized sentences of up to 12 words."""
    tokens = words(rng, n_words)
    return " ".join(
        " ".join(tokens[n : n + 12]).capitalize() + "." for n in range(0, n_words, 12)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with new tokens."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def generate_overlapping_docs(
    rng: random.Random, n_docs: int
) -> list[tuple[int, str | None]]:
    """Generate documents that mix random words with excerpts from shared passages.

    Also appends exact duplicates, edge-case texts and one long document.
    """
    passages = [words(rng, 120) for _ in range(4)]

    def generate_fragment() -> str:
        start = rng.randrange(100)
        length = rng.randrange(1, 45)
        tokens = (
            rng.choice(passages)[start : start + length]
            if rng.random() < 0.5
            else words(rng, 9)
        )
        return rng.choice([" ", " ", " ", "\n", "  "]).join(tokens)

    texts = [
        " ".join(generate_fragment() for _ in range(rng.randrange(8)))
        for _ in range(n_docs)
    ]
    texts += [
        *texts[:5],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(generate_fragment() for _ in range(3000)),
    ]
    ids = rng.sample(range(-(2**40), 2**40), len(texts))
    return list(zip(ids, texts, strict=True))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.select("*", *(F.lit("clash").alias(name) for name in names))


def documents(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose column name collisions."""
    schema = f"doc_id bigint, text string{extra_schema and ', ' + extra_schema}"
    return with_conflicting_columns(create_local_df(spark, rows, schema))
