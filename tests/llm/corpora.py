"""Small test corpora. All texts in this directory are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.llm.words import WORD_PATTERN
from tests.support import make_df

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "naïve 東京 😀 a\u00a0b \x00",
    "x" * 5000,
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    """_lane _hot _metadata bucket copy digest group hash ids json kept locator n_words
    offset order others rank row row_key score size spans""".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are very unlikely to repeat."""
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def make_corpus(spark: SparkSession, rows, schema: str = TEXTS_SCHEMA) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that can expose name collisions."""
    extra_columns = {name: lit("extra") for name in INTERNAL_COLUMN_NAMES}
    return make_df(spark, schema, rows).repartition(3).withColumns(extra_columns)
