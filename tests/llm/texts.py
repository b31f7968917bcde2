"""Text generators and edge-case rows that every corpus operator must handle. All data is synthetic."""

import random

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = "an be co de el fa gi ho in ju ka le mo ne or pu ra si ta un".split()
_SHORT_WORDS = "the of and to a in is it".split()


def make_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def make_paragraph(seed: int, n_words: int = 60) -> str:
    return " ".join(make_words(seed, n_words)).capitalize() + "."


def make_article(seed: int, n_lines: int = 4) -> str:
    return "\n".join(
        make_paragraph(1000 * seed + i, 20 + (seed + 7 * i) % 30)
        for i in range(n_lines)
    )


def with_one_edit(text: str, seed: int) -> str:
    words = text.split(" ")
    words.insert(random.Random(seed).randrange(len(words)), f"edit{seed}")
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c \n",
    "one",
    "İSTANBUL ΟΔΟΣ Straße\u00a0\u2003 e\u0301 \U0001f344\U0001f344 \x00 \x1c \u0085 日本語",
    "x" * 300_000,
    "\n".join(make_paragraph(seed, 12) for seed in range(5000)),
]

# One row per edge-case text, then a duplicate row, an id with two texts, and two rows with null ids.
EDGE_CASE_DOC_ROWS = [
    *[
        (doc_id, text, None if doc_id % 2 else "en", None if doc_id % 3 else "a")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ],
    (100, make_article(100), "en", "a"),
    (100, make_article(100), "en", "a"),
    (101, make_article(101), "en", "b"),
    (101, make_article(102), "en", "b"),
    (None, make_article(103), "en", "b"),
    (None, make_article(104), None, None),
]

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = """id text_key key entry _entry _key_id _key_host _key_text_key _right_key_0 _rows _found _score _kept_lines
features probability prediction rawPrediction _score_raw label fold count size words node a b dotted.name""".split()
