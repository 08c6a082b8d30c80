"""A small synthetic test corpus covering edge cases."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendworth.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ka lo mi re su tan vel or is un é ü pra sto".split()
# Names the operators use for their intermediate and output columns.
COLLIDING_COLUMNS = """id variant found spans size kept count start weight key range serial plan stripe band shard slot copies
    language block _id _variant _found _fields _key _weight _range _serial _place _source _plan _stripe""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random pseudo-words with a line break roughly every 15 words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + ("\n" if rng.random() < 0.07 else " ") for word in words
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def _build_edge_case_texts() -> list[tuple[int | None, str | None]]:
    base_text = generate_prose(1, 300)
    passage = generate_prose(2, 70)
    line = generate_prose(3, 12)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "a b c d",
        "a\x00b \xa0 c d \x1c 😀 #*$%&|<> e",
        None,
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\t "),
        apply_random_edits(base_text, 1, 2),
        apply_random_edits(base_text, 2, 5),
        apply_random_edits(base_text, 3, 40),
        "x" * 700,
        "ab " * 150,
        "é" * 99,
        "é" * 101,
        f"{line}\n" * 9 + "\n \n\n",
        f"{generate_prose(4, 30)} {passage}",
        f"{passage} {generate_prose(5, 30)}",
        f"{generate_prose(6, 9)} {passage} {generate_prose(7, 9)} {passage}",
        f"{generate_prose(8, 90_000)} {base_text} {generate_prose(9, 500)}",
        *(
            f"{generate_prose(seed, 40)}\n{line}\n{generate_prose(-seed * 7, 40)}"
            for seed in range(100, 130)
        ),
    ]
    ids = random.Random(0).sample(range(-20, 200), len(texts))
    duplicate_row = (500, generate_prose(10, 60))
    null_id_row = (None, generate_prose(11, 60))
    id_edge_cases = [
        (501, passage),
        (501, f"{generate_prose(12, 25)} {passage}"),
        (None, base_text),
        (None, None),
        (2**62, passage),
    ]
    return [
        *zip(ids, texts),
        duplicate_row,
        duplicate_row,
        null_id_row,
        null_id_row,
        *id_edge_cases,
    ]


EDGE_CASE_TEXTS = _build_edge_case_texts()


def documents(spark: SparkSession, texts: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text[, lang[, source]]) rows.

    Omitted fields are derived from the text length.
    """

    def fill_defaults(doc_id, text, *metadata):
        length = len(text or "")
        defaults = ["en", "en", None][length % 3], ["web", "web", "Books", "é", None][
            length % 5
        ]
        return doc_id, text, *metadata, *defaults[len(metadata) :], length or None

    return create_local_dataframe(
        spark, [fill_defaults(*row) for row in texts], DOCUMENT_SCHEMA
    ).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in [*COLLIDING_COLUMNS, "a.b"]
            if name not in df.columns
        }
    )


def assert_extra_columns_preserved(
    result: Sequence, output_columns: Iterable[str]
) -> None:
    """Assert that all colliding columns are unchanged, except the operator's own `output_columns`."""
    assert {
        row[name]
        for row in result
        for name in {*COLLIDING_COLUMNS, "a.b"} - set(output_columns)
    } == {"mine"}
