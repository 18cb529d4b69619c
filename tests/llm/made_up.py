"""Synthetic test documents, including deliberate edge cases."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "row id hash kept text_hash node size item shard slot score spans tokens topic form ids"

_SYLLABLES = "ka lo mi nu ra sé to ül ve zo an ber chi dor".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of pseudo-words. Texts with the same seed share a prefix."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


# Null, empty, blank and very long texts, ties, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, generate_text(1, 200_000)),
    (5, "Tie ünï 🏀 one"),
    (6, "Tie ünï 🏀 one"),
    (7, generate_text(2, 50)),
    (7, generate_text(2, 50)),
    (8, generate_text(3, 50)),
    (8, generate_text(4, 50)),
    (None, generate_text(5, 50)),
    (-9, "x" * 20_000),
]
