"""Word and shingle hashes of whole texts, computed with numpy on byte buffers.

A batch of texts becomes one UTF-8 buffer; words are maximal runs of bytes of one
class in a 256-entry table, where class 0 separates words.  ASCII capitals hash like small letters.
Hashes are 64 bits wide, so two different strings among a billion meet with a
chance of about one in forty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
# Bytes of text hashed at a time; one longer text is hashed alone.
BUFFER_BYTES = 2_000_000

_BYTES = np.arange(256)
# Words between white space: anything but space and the controls 9 to 13.
SPACED = ((_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))).astype(np.uint8)
# Words of letters and digits: ASCII letters, ASCII digits, all non-ASCII bytes.
ALPHANUMERIC = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
                | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)).astype(np.uint8)
# The same words, and runs of punctuation between them as words of their own.
PUNCTUATED = np.where(ALPHANUMERIC == 1, 1, 2 * SPACED).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(folded: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if folded:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


_FOLDED = _byte_codes(True)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2**64, kept for later calls."""
    have = _powers[base]
    while len(have) < n:
        step = np.uint64(pow(base, len(have), 1 << 64))
        have = np.concatenate([have, have * step])
    _powers[base] = have
    return have[:n]


def buffers(texts: Iterable[str | None], limit: int = BUFFER_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8 (null: empty), in lists of about ``limit`` bytes."""
    held, size = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        if held and size + len(raw) > limit:
            yield held
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield held


def word_hashes(raws: list[bytes], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more than texts)."""
    data = np.frombuffer(b" " + b" ".join(raws) + b" ", np.uint8)
    kind = classes[data]
    starts = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0)) + 1
    text_starts = np.cumsum([1] + [len(r) + 1 for r in raws])
    offsets = np.searchsorted(starts, text_starts)
    if not len(starts):
        return np.zeros(0, np.uint64), offsets
    codes = _FOLDED[data] * (kind > 0)
    sums = np.add.reduceat(codes * powers(_BASE, len(data)), starts)
    return mix(sums * powers(_BASE_INVERSE, len(data))[starts]), offsets


def shingle_hashes(words: np.ndarray, offsets: np.ndarray,
                   width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the index of the text each is in.

    A text with fewer words, but not none, gives one shingle of all its words.
    """
    counts = np.diff(offsets)
    text_of = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    total = np.zeros(len(words), np.uint64)
    for k in range(min(width, len(words))):
        factor = np.uint64(pow(_BASE, k + 1, 1 << 64))
        total[: len(words) - k] += words[k:] * factor
    room = offsets[1:][text_of] - np.arange(len(words))
    whole = room >= width
    out, texts = mix(total[whole]), text_of[whole]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        factors = np.array([pow(_BASE, k + 1, 1 << 64) for k in range(width)], np.uint64)
        sums = [np.sum(words[offsets[i]:offsets[i + 1]] * factors[: counts[i]]) for i in short]
        out = np.concatenate([out, mix(np.array(sums, np.uint64) + np.uint64(1))])
        texts = np.concatenate([texts, short.astype(np.int32)])
    return out, texts


def shingle_sets(texts: Iterable[str | None], width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles over words between white space, in ascending order."""
    for raws in buffers(texts):
        shingles, text_of = shingle_hashes(*word_hashes(raws, SPACED), width)
        order = np.argsort(text_of, kind="stable")
        ends = np.cumsum(np.bincount(text_of, minlength=len(raws)))
        shingles, begin = shingles[order], 0
        for end in ends:
            yield np.unique(shingles[begin:end])
            begin = end
