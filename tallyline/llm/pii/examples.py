"""Training windows for the tagger: excerpts of labelled texts, augmented with synthetic values.

A corpus covers few PII formats and contains few hard negatives. Inserting synthetic positives
and negatives into the corpus's own text teaches the network the missing cases.
"""

import re
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_lowercase, digits

import numpy as np

from tallyline.llm.pii.rules import Span
from tallyline.llm.pii.tagging import encode_symbols, spans_to_tags

WINDOW_SIZE = 80
EXCERPTS_PER_TEXT = 8

_BATCH_SIZE = 64
_SYNTHETIC_FRACTION = 0.7
# Templates by PII kind, with hard negatives under None. D stands for a digit, N for a number up
# to 255, W for a word, X for a hexadecimal string, and T for a domain suffix.
_VALUE_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W_WN@W-W.T",
        "W.N@WD.W.T",
        "W+W@W.W.T",
        "W [at] W [dot] T",
        "W(at)W(dot)T",
        "W.W[at]W.T",
        "W @ W.T",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "N[.]N[.]N[.]N"),
    "card": (
        "DDDDDDDDDDDDDDDD",
        "DDDD DDDD DDDD DDDD",
        "DDDD-DDDD-DDDD-DDDD",
        "DDDD.DDDD.DDDD.DDDD",
        "DDDD DDDDDD DDDDD",
    ),
    "phone": (
        "+D (DDD) DDD-DDDD",
        "+DD DD DDDD DDDD",
        "+DDDDDDDDDDD",
        "(DDD) DDD-DDDD",
        "DDD-DDD-DDDD",
        "DDD.DDD.DDDD",
        "DDDD/DDDDDDD",
    ),
    None: (
        "N",
        "DDDD",
        "DDDDDD",
        "DDDDDDDDD",
        "N.D",
        "D.N.N",
        "N, N, N, N",
        "N N N N",
        "$N,DDD.DD",
        "DDDD-DD-DD",
        "DD.DD.DDDD",
        "DDDD-DD-DD DD:DD:DD",
        "DDDD-DDDD",
        "(DDDD)",
        "+N%",
        "X",
        'W = "X"',
        "@W",
        "www.W.T",
        "https://W.T/W/N",
        "W.W",
        "[W]",
        "(W)",
    ),
}
_DOMAIN_SUFFIXES = ("com", "org", "net", "de", "fr", "es", "io", "co.uk")
_CONTEXT_TEMPLATES = ("{} ", "{} ", "{} ", "{}. ", "{}, ", "({}) ", '"{}" ', "{}!! ")
_NUMBER_RE = re.compile(r"[0-9]\S*")

Excerpt = tuple[np.ndarray, np.ndarray]


def extract_excerpts(text: str, spans: Sequence[Span]) -> list[Excerpt]:
    """Extract a few (symbols, tags) excerpts around a text's midpoint, then spans, then numbers."""
    centres = [len(text) // 2, *((span.start + span.end) // 2 for span in spans)]
    centres += [
        match.start()
        for match, _ in zip(_NUMBER_RE.finditer(text), range(EXCERPTS_PER_TEXT))
    ]
    excerpts = []
    for centre in centres[:EXCERPTS_PER_TEXT]:
        offset = centre - WINDOW_SIZE * 3 // 4
        excerpt = (
            " " * min(max(-offset, 0), WINDOW_SIZE)
            + text[max(offset, 0) : max(centre + WINDOW_SIZE, 0)]
        )
        excerpt = excerpt.ljust(WINDOW_SIZE * 3 // 2)[: WINDOW_SIZE * 3 // 2]
        shifted_spans = (
            Span(kind, start - offset, end - offset) for kind, start, end in spans
        )
        excerpts.append(
            (encode_symbols(excerpt), spans_to_tags(shifted_spans, len(excerpt)))
        )
    return excerpts


def generate_training_batches(excerpts: Sequence[Excerpt]) -> Iterator[Excerpt]:
    """Yield deterministic (symbols, tags) batches indefinitely, indexed by (position, window)."""
    rng = Random(0)
    while True:
        windows = [
            _sample_window(*rng.choice(excerpts), rng) for _ in range(_BATCH_SIZE)
        ]
        yield tuple(np.stack(arrays, axis=1) for arrays in zip(*windows))


def generate_synthetic_value(kind: str | None, rng: Random) -> str:
    """Generate a synthetic value of the given PII kind, or a hard negative for ``None``."""

    def expand_placeholder(char: str) -> str:
        match char:
            case "D":
                return rng.choice(digits)
            case "N":
                return str(rng.randrange(rng.choice([10, 256, 256])))
            case "W":
                return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
            case "X":
                return rng.randbytes(rng.randint(4, 20)).hex()
            case "T":
                return rng.choice(_DOMAIN_SUFFIXES)
        return char

    return "".join(map(expand_placeholder, rng.choice(_VALUE_TEMPLATES[kind])))


def _sample_window(symbols: np.ndarray, tags: np.ndarray, rng: Random) -> Excerpt:
    offset = rng.randrange(len(symbols) - WINDOW_SIZE + 1)
    symbols = symbols[offset : offset + WINDOW_SIZE]
    tags = tags[offset : offset + WINDOW_SIZE]
    if rng.random() >= _SYNTHETIC_FRACTION or tags.any():
        return symbols, tags
    kind = rng.choice([*_VALUE_TEMPLATES, None])
    value = generate_synthetic_value(kind, rng)
    template = rng.choice(_CONTEXT_TEMPLATES)
    synthetic = encode_symbols(" " + template.format(value))
    position = rng.randrange(WINDOW_SIZE - len(synthetic))
    start = position + 1 + template.index("{")
    symbols = np.concatenate(
        [symbols[:position], synthetic, symbols[position + len(synthetic) :]]
    )
    return symbols, spans_to_tags(
        [Span(kind, start, start + len(value))] if kind else [], WINDOW_SIZE
    )
