"""Small document tables that the tests build. All texts and personal data in them are made up for the tests."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, rank int"


def folded_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sample_texts() -> list[str | None]:
    """Odd texts first, then invented prose with exact copies, near copies and repeated passages."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 6))) for _ in range(300)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 160))) for _ in range(60)]
    near = []
    for text in prose[:15]:
        words = text.split()
        words[rng.randrange(len(words))] = "Changed"
        near.append(" ".join(words))
    passage = prose[0]
    odd = [None, "", " \n\t ", "one", "One", "a b c d", "a b c d e a b c d e a b c d e", "x" * 70_000,
           f"{passage}\n{passage}\n{passage}", "  two  blanks \n\n\nlines here  ", "it's <|endoftext|> here", "#$ | *"]
    return odd + prose + prose[:8] + near


def documents(spark, texts=None):
    """A document table with an extra column, a null id, a null source and a repeated row."""
    texts = sample_texts() if texts is None else texts
    rows = [(i, text, ["web", "books", None][i % 3], i) for i, text in enumerate(texts)]
    extra = [(None, "no id here", "web", 0), rows[20], rows[20]] if len(rows) > 20 else []
    return spark.createDataFrame(rows + extra, SCHEMA)
