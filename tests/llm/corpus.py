"""Small test corpora. All texts, insults and addresses in these tests are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gaugelake.schemas import LONG, TEXT, columns
from tests.samples import make_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñ".split()

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One",
    "two  Words ",
    "ÉCOLE école İi\u00a0no break\u2003wide\x85next\x1fline \x00",
    "日本語のテキスト 🌧🌧 e\u0301 #*$%&|<>",
    "a b c a b c a b\nx\n x\nx\n \n \nx\r",
    "same same same same same same",
    "z" * 30_000,
]


def prose(seed: object, n_words: int = 120, per_line: int = 20) -> str:
    """Generate lines of random pseudo-words. Texts from different seeds share no long n-grams."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + per_line])
        for start in range(0, n_words, per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


LONG_TEXT = prose("long", 200_000)


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at ``positions`` and return the text as a single line."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def documents(texts: Iterable | Mapping, partitions: int = 2) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_df(columns(doc_id=LONG, text=TEXT), rows).coalesce(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(dict.fromkeys(names, F.lit("mine")))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in sorted(rows, key=lambda row: row[key])}


def values(df: DataFrame, column: str, key: str = "doc_id") -> list:
    """Collect the values of ``column``, ordered by ``key``."""
    return [row[column] for row in collect_by_id(df.select(key, column), key).values()]
