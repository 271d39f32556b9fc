"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "x",
    "12345 67890",
    "a\x00b \x00",
    "😀 naïve 漢字，かな ﻿    end \x85 ß İ",
    "it's  two   spaces \n\n and <|endoftext|> 'll 's ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "place first matches spans kept version start count pool bucket block size n word words "
    "anchor prompt salt _salt ids payload original length_before n_words score"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate mostly unique random words, with a stop word at every fourth position."""
    rng = random.Random(seed)
    return " ".join(
        (
            "".join(rng.choices("abcdefghiklmnoprstuéö", k=rng.randint(3, 8)))
            if i % 4
            else rng.choice(["the", "the", "of", "and", "to"])
        )
        for i in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    records = [
        (doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]
    }
    return spark.createDataFrame(records, schema).coalesce(3).withColumns(extra_columns)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text: str | None) -> list[int]:
    return load_tokenizer().encode(text or "", add_special_tokens=False).ids


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
