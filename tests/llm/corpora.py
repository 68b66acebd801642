"""Synthetic test documents."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "digest",
    "salt",
    "spans",
    "ids",
    "score",
    "kept",
    "place",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "It's 12,345 o'clock   and\n\n\nthey'RE here.  ",
    "before<|endoftext|>after <|endoftext|>  <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "no\u00a0break\u00a0  space\u3000 wide\u2028 line\u0085 next\x1c \x00 nul\u200b zero",
    "cafe\u0301 \u0301accent ΟΔΟΣ İstanbul Straße ǅ",
    "日本語のテキスト。 한국어 문장 हिन्दी पाठ",
    "\U0001f600 \U0001f468\u200d\U0001f469\u200d\U0001f467 \U0010ffff",
    "x" * 5000,
    " " * 3000 + "end",
]


def generate_text(
    num_words: int, seed: int, syllables: str = "ka lo mi ren tu sha bel or"
) -> str:
    """Generate sentences of random words built from `syllables`."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [". ", ".\n"]) for word in words
    ).strip()


def generate_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Generate edge-case and very long documents, plus duplicate rows, a duplicate ID and null IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(40_000, 0),
        *(generate_text(30 * seed, seed) for seed in range(1, 9)),
    ]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        rows[-1],
        rows[0],
        (3, "another text"),
        (None, "no id"),
        (None, None),
    ]
