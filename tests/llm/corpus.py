"""Small test corpora and naive reference implementations of the operators. All texts are synthetic."""

import base64
import os
import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faturix.runtime.frames import create_local_df
from tests.support.plain import groups_of

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PYTHON_NODES = re.compile("Python|InArrow|InPandas|ExistingRDD")

_JUNK_SUFFIXES = {"symbols": "###", "menu": " |"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "  It's we'll  they're 'S 'l ''s x'd\n\n 42nd ½ ",
    "ÉCOLE école İstanbul \N{KELVIN SIGN} Straße ΟΔΟΣ e\N{COMBINING ACUTE ACCENT}",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}line\x1cfile\x85next \0 nul",
    "日本語のテキスト 🍋🍋 مرحبا",
    "before <|endoftext|> after \\ ### </turn>",
]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random sentences from common stop words and rarer synthetic words."""
    syllables = ["ta", "ro", "mi", "sen", "lu", "ka", "ver", "no", "di", "pe"]

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "is", "that", "it"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(n_words)
    )


def generate_junk(rng: random.Random, kind: str) -> str:
    words = generate_prose(rng, 150).split()
    if kind == "stutter":
        return " ".join(word for word in words[:5] for _ in range(30))
    return " ".join(
        word.upper() + "!!" if kind == "shouting" else word + _JUNK_SUFFIXES[kind]
        for word in words
    )


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_docs_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with a fixed language and source. IDs start at 0 unless ``ids`` is given."""
    id_text_pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_local_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in id_text_pairs],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(column_names, F.lit("unrelated")))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def find_connected_components(
    texts: Sequence[str | None], shingle_size: int, threshold: str
) -> list[int]:
    """Return the smallest index in each text's connected component, using all-pairs Jaccard similarity."""
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= Fraction(threshold)
    ]
    return [
        min(component)
        for component in groups_of(range(len(shingle_sets)), edges).values()
    ]


@cache
def tiktoken_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    entries = map(
        bytes.split, Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
