"""Small made-up texts for the tests: runs of invented words."""

import random


def text(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


A, B, C = text(120, 1), text(120, 2), text(120, 3)
#: (doc_id, text, lang, source): exact and near copies, shared passages, NULLs, blanks and a long text.
ROWS = [
    (1, A, "en", "a"), (2, A, "en", "a"), (3, A.replace(A.split()[60], "changed", 1), "en", None), (4, B, None, "b"),
    (5, C + " " + " ".join(B.split()[20:90]), "de", "b"), (6, None, "de", "b"), (7, "", "", ""), (8, " \n\t ", "en", "a"),
    (9, "one two", "en", "a"), (10, "One two", "en", "a"), (11, "one two", "en", "a"), (12, text(30_000, 4), "en", "a"),
    (13, "é漢😀 ▁x  y\x00 <s>", "fr", "c"),
]
SCHEMA = "doc_id bigint, text string, lang string, source string"
