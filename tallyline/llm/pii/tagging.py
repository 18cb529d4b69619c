"""Predict spans in texts of any length using sliding-window inference.

Windows overlap by twice the margin. Each character is scored by the window in which it has
context on both sides, and the scores are decoded as one Viterbi path over the whole text. A span
that crosses a window boundary is therefore neither duplicated nor split.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyline.llm.pii.network import Network, viterbi_decode
from tallyline.llm.pii.rules import PII_KINDS, Span

# BIO tagging: tag 0 is outside any span, and each kind has a begin tag and an inside tag.
NUM_TAGS = 1 + 2 * len(PII_KINDS)
NUM_SYMBOLS = 129
STRIDE = 512
MARGIN = 32

# These batch sizes keep the working set within a core's CPU cache.
_WINDOW_BATCH_SIZE = 512
_POSITION_BATCH_SIZE = 16


def _encode_char(character: str) -> int:
    return ord(
        "0"
        if character.isdigit()
        else " " if character.isspace() else character.lower()
    )


_SYMBOL_TABLE = (
    bytes(_encode_char(chr(code)) for code in range(128)) + bytes([128]) * 128
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def encode_symbols(text: str) -> np.ndarray:
    """Encode text as one symbol per code point, ignoring case.

    Digits, whitespace and non-ASCII characters each collapse to a single symbol.
    """
    return np.frombuffer(
        text.encode().translate(_SYMBOL_TABLE, _CONTINUATION_BYTES), np.uint8
    )


def spans_to_tags(spans: Iterable[Span], length: int) -> np.ndarray:
    """Convert spans to BIO tags. Spans may extend past either end of the text."""
    tags = np.zeros(length, np.int8)
    for kind, start, end in spans:
        begin_tag = 1 + 2 * PII_KINDS.index(kind)
        tags[max(start, 0) : max(end, 0)] = begin_tag + 1
        if 0 <= start < min(end, length):
            tags[start] = begin_tag
    return tags


def predict_spans(network: Network, texts: Sequence[str]) -> list[list[Span]]:
    """Predict the PII spans in each text, independently of the other texts in the batch."""
    lengths = np.array([len(text) for text in texts])
    window_counts = lengths // STRIDE + 1
    windows = np.concatenate(list(map(_build_windows, texts, window_counts.tolist())))
    valid_lengths = np.full(len(windows), STRIDE)
    valid_lengths[window_counts.cumsum() - 1] = lengths % STRIDE
    positions, scores = _find_candidate_positions(network, windows, valid_lengths)
    text_offsets = STRIDE * (window_counts.cumsum() - window_counts)
    text_ids = np.searchsorted(text_offsets, positions, side="right") - 1
    is_text = positions - text_offsets[text_ids] < lengths[text_ids]
    positions = positions[is_text]
    scores = scores[is_text]
    text_ids = text_ids[is_text]

    segment_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
    tags = viterbi_decode(
        scores, np.diff(segment_starts, append=len(positions)), network.transitions
    )
    positions = positions[tags > 0]
    text_ids = text_ids[tags > 0]
    tags = tags[tags > 0]
    kinds, is_inside = np.divmod(tags - 1, 2)
    continues_previous = (np.diff(positions, prepend=-2) == 1) & (
        np.diff(kinds, prepend=-1) == 0
    )
    span_starts = np.flatnonzero(~continues_previous | (is_inside == 0))
    spans = [[] for _ in texts]
    for index, length in zip(
        span_starts.tolist(), np.diff(span_starts, append=len(positions)).tolist()
    ):
        start = int(positions[index] - text_offsets[text_ids[index]])
        spans[text_ids[index]].append(
            Span(PII_KINDS[kinds[index]], start, start + length)
        )
    return spans


def _build_windows(text: str, count: int) -> np.ndarray:
    padded = encode_symbols(" " * MARGIN + text.ljust(count * STRIDE + MARGIN))
    return sliding_window_view(padded, STRIDE + 2 * MARGIN)[::STRIDE]


def _find_candidate_positions(
    network: Network, windows: np.ndarray, valid_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the best path may have a nonzero tag, and their scores.

    Where tag 0's margin exceeds what any two transitions can offset, every best path uses tag 0.
    Pruning those positions does not change the result, and saves nearly all memory and decoding.
    Windows are batched by similar ``valid_lengths``, and each batch's excess padding is skipped.
    """
    transitions = network.transitions
    max_gains = (transitions - transitions[:, :1]).max(axis=0) + (
        transitions - transitions[:1]
    ).max(axis=1)
    positions, candidate_scores = [], []
    for batch in np.array_split(
        np.argsort(valid_lengths), len(windows) // _WINDOW_BATCH_SIZE + 1
    ):
        end = MARGIN + max(valid_lengths[batch[-1]], 1)
        starts = range(MARGIN, end, _POSITION_BATCH_SIZE)
        slices = [
            slice(start, min(start + _POSITION_BATCH_SIZE, end)) for start in starts
        ]
        symbols = windows[batch, : end + MARGIN].T
        for start, scores in zip(starts, network.tag_scores(symbols, slices)):
            step, window = np.nonzero(
                (scores[:, 1:] + max_gains[1:, None]).max(axis=1) >= scores[:, 0]
            )
            positions.append(batch[window] * STRIDE + start - MARGIN + step)
            candidate_scores.append(scores[step, :, window])
    order = np.argsort(positions := np.concatenate(positions))
    return positions[order], np.concatenate(candidate_scores)[order]
