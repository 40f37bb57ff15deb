"""A small edge-case corpus. All texts, including credentials, are synthetic test data."""

from __future__ import annotations

import random

from lendcart.plans.bounded import create_local_df

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id row key digest length start score kept n_words host path value hash a.b".split()
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of random synthetic words with no long repeated spans."""
    rng = random.Random(seed)
    syllables = "the an er on in re st ou ing tion é ü ñ ble Sh".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).rstrip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


BENCHMARK = [
    (2, generate_text(900, 30)),
    (10, generate_text(900, 12)),
    (10, generate_text(900, 12)),
    (3, "Short, ITEM here"),
    (4, "zebra"),
    (5, "one two three four five six seven eight nine"),
    (6, "la " * 12),
    (7, ""),
    (8, None),
    (None, "nameless item"),
]

SECRETS = (
    "é😀 Password = \"hunter2hunter2x\" and API_KEY:'abc' token: secret = understatementing "
    "apikey=0123456789abcdef0123 AKIAABCDEFGHIJKLMN AKIASHORT ſecret=understatementing "
    "bearer Zk9xQ2m7Vb1LpT8sWd4RyH6uJn3EaG5c next to getUserAccountSettings"
)

DOCUMENTS = [
    *((doc_id, generate_text(doc_id, 40 + 25 * doc_id)) for doc_id in range(12)),
    (12, generate_text(5, 165)),
    (13, replace_random_words(generate_text(11, 315), 1, 2)),
    (14, replace_random_words(generate_text(11, 315), 2, 40)),
    *[(15, generate_text(15, 120))] * 3,
    (16, generate_text(16, 90)),
    (16, generate_text(17, 90)),
    (None, generate_text(18, 100)),
    (None, generate_text(10, 290)),
    (None, None),
    (20, None),
    (21, ""),
    (22, " \n\t\x0b\x0c\r "),
    (23, "word"),
    (24, generate_text(24, 60_000)),
    (25, "a" * 30_000),
    (26, "la " * 700),
    (27, "same line\n \n \nsame line\nsame line \n" * 9),
    (
        28,
        f"{generate_text(28, 50)} {generate_text(900, 30).upper()} {generate_text(900, 14)} short item-here; ZEBRA",
    ),
    (29, f"{generate_text(29, 60)} {SECRETS}"),
    (
        30,
        "x\u00a0y  \u2003z \u3000 it's <|endoftext|> \x00 日本語 ÉCOLE   \n\n end " * 3,
    ),
    (
        31,
        f"{generate_text(31, 30)} {generate_text(9, 150)} nameless item {generate_text(32, 30)}",
    ),
    (32, "One two three four five six seven eight nine"),
    (-(2**63), " ".join(f"w{i}###" for i in range(40))),
]


def frame(spark, rows, schema: str = "doc_id long, text string"):
    """Create a multi-partition DataFrame from ``rows`` with all conflicting columns added."""
    conflicting_columns = [f"'clash' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_local_df(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *conflicting_columns)
    )
