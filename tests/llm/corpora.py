"""Small synthetic corpora and assertions shared across test modules."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from tests.compare import get_physical_plan

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba ke li mo nu ra se ti vo zu an er in on ul th".split()
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words mixed with English stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.2
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    """Join the output of :func:`generate_words` into a single line."""
    return " ".join(generate_words(seed, n_words))


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random words replaced, deleted or duplicated."""
    rng, result = random.Random(seed), list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice(
            [[f"x{rng.random()}"], [], [result[index]] * 2]
        )
    return result


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.translate(_LOWER)


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that no Python runs on the executors."""
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
