"""Small made-up documents for the text operators, with the odd rows that real corpora hold."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ra", "ton", "vel", "mi", "sor", "kan", "ple", "du", "fi", "gor", "été", "ña"]


def words(rng: random.Random, n: int) -> list[str]:
    """Made-up words, few enough that some repeat."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def prose(rng: random.Random, n: int) -> str:
    """Made-up text of n words in lines of about ten."""
    made = words(rng, n)
    return "\n".join(" ".join(made[i : i + 10]) for i in range(0, n, 10))


def document(doc_id, text, lang="en", source="site0"):
    return (doc_id, text, lang, source, len(text) if text is not None else None)


def odd_documents() -> list[tuple]:
    """Null, empty, blank, repeated, one-word and long texts; null columns; mixed white space."""
    rng = random.Random(5)
    text = prose(rng, 60)
    return [
        document(1, text), document(2, text), document(3, None), document(4, ""), document(5, " \n\t "),
        document(6, "word"), document(7, "The the THE the\x0bthe\x0cthe the the the the the the"),
        document(8, prose(rng, 30_000)), document(9, text, None, None), document(10, "a b c d e f #$%\n\n#$%\n#$% \n"),
        document(11, "x y z\n" * 5 + "été é́ 🎉 " * 4), (12, None, None, None, None),
        document(13, text.upper(), source="site1"), document(13, text.upper(), source="site1"),
    ]
