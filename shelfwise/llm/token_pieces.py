"""A tokenizer compiled to a finite-state transducer that runs over text in parallel.

The tokenizer's split pattern becomes a deterministic transducer: reading a
character changes its state and marks where pieces begin.  Texts are cut into chunks
of equal length.  What a chunk does to every possible state is one element of a small
closed set of state maps, so all chunks are read at once, their maps are composed by a
parallel prefix scan, and a second pass from the known states marks the pieces.  The
transition that ends a piece emits the tokens of that piece, which the tokenizer gives
once for each different piece.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from shelfwise.llm.text_hashes import mix

# The split pattern this transducer stands for.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, NUMBER, OTHER, APOSTROPHE, STMD, R, V, L, E, LETTER = range(10)
# States: nothing open; in letters; in other characters; after a first apostrophe; after 'r, 'v, 'l.
START, IN_LETTERS, IN_OTHER, QUOTE, QUOTE_R, QUOTE_V, QUOTE_L = range(7)
_STATES, _SYMBOLS = 7, 10
HERE, BEFORE = 1, 2  # marks: a piece begins at this character, at the one before

_CHUNK = 512
_CHARACTERS = 2_000_000
# Different pieces whose tokens a task keeps before it starts afresh.
_KEPT_PIECES = 500_000
# Pieces that the library is given at once.
_LINE = 256
_BASE = 0x9E3779B97F4A7C15


def _begin(symbol: int) -> tuple[int, int]:
    state = {SPACE: START, NUMBER: START, OTHER: IN_OTHER, APOSTROPHE: QUOTE}.get(symbol, IN_LETTERS)
    return state, 0 if symbol == SPACE else HERE


def _step(state: int, symbol: int) -> tuple[int, int]:
    """The next state, and the marks that the transition emits."""
    if state == IN_LETTERS and symbol >= STMD:
        return IN_LETTERS, 0
    if state in (IN_OTHER, QUOTE) and symbol in (OTHER, APOSTROPHE):
        return IN_OTHER, 0
    if state == QUOTE and symbol in (STMD, R, V, L):
        return {STMD: START, R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}[symbol], 0
    if state >= QUOTE_R:
        if symbol == (L if state == QUOTE_L else E):
            return START, 0
        after, marks = _step(IN_LETTERS, symbol)
        return after, marks | BEFORE
    return _begin(symbol)


def _compile() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Transitions; and all state maps, their extension by a symbol and their composition."""
    steps = [[_step(s, c) for c in range(_SYMBOLS)] for s in range(_STATES)]
    maps = [tuple(range(_STATES))]
    number, extended = {maps[0]: 0}, []
    for known in maps:
        row = []
        for symbol in range(_SYMBOLS):
            longer = tuple(steps[s][symbol][0] for s in known)
            if longer not in number:
                number[longer] = len(maps)
                maps.append(longer)
            row.append(number[longer])
        extended.append(row)
    composed = [[number[tuple(b[s] for s in a)] for b in maps] for a in maps]
    transitions = np.array([[s * 4 + m for s, m in row] for row in steps], np.uint8)
    return (transitions.ravel(), np.array(maps, np.uint8), np.array(extended, np.int16).ravel(),
            np.array(composed, np.int16))


_TRANSITIONS, _MAPS, _EXTENDED, _COMPOSED = _compile()


def _symbols() -> np.ndarray:
    """The transducer's symbol for every Unicode character."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[*range(0x09, 0x0E), 0x85]] = SPACE
    for text, symbol in (("'", APOSTROPHE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
        table[[ord(c) for c in text]] = symbol
    return table


def piece_marks(symbols: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each symbol.  The sequence must end with a space."""
    n = len(symbols)
    lanes = -(-n // _CHUNK)
    padded = np.zeros(lanes * _CHUNK, np.uint8)
    padded[:n] = symbols
    columns = np.ascontiguousarray(padded.reshape(lanes, _CHUNK).T)
    done = np.zeros(lanes, np.int16)
    for column in columns:
        done = _EXTENDED[done * np.int16(_SYMBOLS) + column]
    width = 1
    while width < lanes:
        done = np.concatenate([done[:width], _COMPOSED[done[:-width], done[width:]]])
        width *= 2
    state = np.concatenate([[START], _MAPS[done[:-1], START]]).astype(np.uint8)
    marks = np.empty_like(columns)
    for column, out in zip(columns, marks):
        moved = _TRANSITIONS[state * np.uint8(_SYMBOLS) + column]
        np.bitwise_and(moved, 3, out=out)
        state = moved >> 2
    flat = marks.T.ravel()[:n]
    begins = (flat & HERE) > 0
    begins[:-1] |= (flat[1:] & BEFORE) > 0
    return begins


class PieceTokenizer:
    """Token ids of whole texts, equal to the library's for the same tokenizer file.

    Special strings inside a text give their special tokens; none are added.
    Different pieces are told apart by 64-bit hashes.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        split = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
        steps = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        if split.get("pattern") != {"Regex": PATTERN} or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("only tokenizers with this module's split pattern can be compiled")
        # Spark already gives each core a task of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t["content"] for t in spec["added_tokens"]]
        vocabulary, suffix = self.library.get_vocab(), spec["model"].get("end_of_word_suffix")
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.symbols = _symbols()
        self.codes = mix(np.arange(1, 0x110001, dtype=np.uint64)) * (self.symbols != SPACE)
        self.spaces = "".join(map(chr, np.flatnonzero(self.symbols == SPACE)))
        self.powers = np.ones(1, np.uint64)
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[int, int] = {}
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _normal(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        # The library lowers each character by itself, also a capital sigma at a word's end.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _tokens(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and how many each has.

        Pieces go to the library in lines of many, since a call costs more than a piece.  The
        last token of a piece shows where it ends.
        """
        lines = [pieces[i:i + _LINE] for i in range(0, len(pieces), _LINE)]
        found = self.library.encode_batch_fast([" ".join(line) for line in lines], add_special_tokens=False)
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for line, encoded in zip(lines, found):
            tokens = np.array(encoded.ids, np.uint32)
            ends = np.flatnonzero(self.last[tokens]) + 1
            if len(ends) != len(line) or ends[-1] != len(tokens):
                alone = [e.ids for e in self.library.encode_batch_fast(line, add_special_tokens=False)]
                tokens = np.fromiter(chain.from_iterable(alone), np.uint32)
                ends = np.cumsum([len(a) for a in alone])
            ids.append(tokens)
            lengths.append(np.diff(ends, prepend=0))
        return np.concatenate(ids), np.concatenate(lengths)

    def _learn(self, pieces: list[str], hashes: list[int]) -> None:
        ids, lengths = self._tokens(pieces)
        self.rows.update(zip(hashes, range(len(self.rows), len(self.rows) + len(hashes))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def _pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For every piece in order its row in the tables; where each text's pieces begin."""
        joined = "\n".join(texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.flatnonzero(piece_marks(self.symbols[points]))
        text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        offsets = np.searchsorted(starts, text_starts)
        if not len(starts):
            return np.zeros(0, np.int64), offsets
        ends = np.append(starts[1:], len(points))
        inside = (np.arange(starts[0], len(points), dtype=np.int32)
                  - np.repeat(starts.astype(np.int32), ends - starts))
        while len(self.powers) <= inside.max():
            factor = np.uint64(pow(_BASE, len(self.powers), 1 << 64))
            self.powers = np.concatenate([self.powers, self.powers * factor])
        values = self.codes[points[starts[0]:]] * self.powers[inside]
        hashes, first, which = np.unique(np.add.reduceat(values, starts - starts[0]),
                                         return_index=True, return_inverse=True)
        if len(self.rows) > _KEPT_PIECES:
            self._forget()
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.rows]
        if new:
            self._learn([joined[starts[k]:ends[k]].rstrip(self.spaces) for k in first[new].tolist()],
                        [keys[i] for i in new])
        rows = np.fromiter(map(self.rows.__getitem__, keys), np.int64, len(keys))
        return rows[which], offsets

    def _batches(self, texts: Iterator[str | None]) -> Iterator[tuple[list[str], dict[int, list[int]]]]:
        """Normalised texts in lists of bounded size; ids of those that hold special strings."""
        held, special, size = [], {}, 0
        for text in texts:
            text = text or ""
            if any(s in text for s in self.special):
                special[len(held)] = self.library.encode(text, add_special_tokens=False).ids
                text = ""
            if held and size + len(text) > _CHARACTERS:
                moved = special.pop(len(held), None)
                yield held, special
                held, special, size = [], {} if moved is None else {0: moved}, 0
            held.append(self._normal(text))
            size += len(text) + 1
        if held:
            yield held, special

    def count(self, texts: Iterator[str | None]) -> np.ndarray:
        """Number of tokens of each text; 0 for null."""
        out = [np.zeros(0, np.int64)]
        for held, special in self._batches(texts):
            rows, offsets = self._pieces(held)
            emitted = np.concatenate([[0], np.cumsum(self.lengths[rows])])
            counts = np.diff(emitted[offsets])
            for at, ids in special.items():
                counts[at] = len(ids)
            out.append(counts)
        return np.concatenate(out)

    def encode(self, texts: Iterator[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; none for null."""
        for held, special in self._batches(texts):
            rows, offsets = self._pieces(held)
            lengths = self.lengths[rows]
            emitted = np.concatenate([[0], np.cumsum(lengths)])
            at = np.repeat(self.starts[rows] - emitted[:-1], lengths) + np.arange(emitted[-1])
            ids, bounds = self.ids[at], emitted[offsets]
            for k in range(len(held)):
                yield (np.array(special[k], np.uint32) if k in special
                       else ids[bounds[k]:bounds[k + 1]])
