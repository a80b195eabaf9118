"""Helpers for building small test corpora. All words, credentials and personal data are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka ti mo ru ne sa pi lo".split(),
    "bb": "schw ung ör zt eich brü ck".split(),
}

# Column names that the operators also use, for testing name collisions.
CLASHING_COLUMNS = """
row verdict score spans key draw copies size number fingerprint component_id start length label found kinds old new
cut text_hash removed budget threshold epochs target col held_out reason kept measures bag excerpt _draw _salt
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "1234 … 😀",
    "one",
    "   名前\x00 İß\r\n\r\nÉ é",
    "x" * 70_000,
    "la " * 30_000,
]


def make_prose(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "aa"
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (i, text, lang, "web", text and len(text) or 0)
            for i, text in enumerate(texts)
        ],
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {
            **dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")),
            "a.map": F.create_map(F.lit(1), F.lit(2)),
        }
    )
