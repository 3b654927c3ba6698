"""The byte-level BPE pre-tokenization regex, compiled to a deterministic finite-state transducer.

The transducer reads character classes and emits piece boundaries. It does not need to scan a text
sequentially: the text is divided into chunks, each chunk is reduced to a map from entry state to
exit state, and a parallel prefix scan composes those maps. This gives every chunk its actual entry
state, so all chunks of all texts are processed in lockstep, regardless of text length.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from kinlist.llm.batches import to_binaries, to_bytes

# The regex that the transducer implements.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 64

# One representative of each character class that the pattern distinguishes. An input symbol is an
# index into this string, offset by the string's length for the first character of a text.
_CLASSES = "!'0 \nasrle"
_LETTER_CLASSES = {"s": "stmd", "r": "rv", "l": "l", "e": "e"}
# Each state is named after the suffix of the piece being matched.
_STATES = ("", "a", "0", "!", "'", "'r", "'l", " ", "\n")
_CONTRACTIONS = ("'s", "'re", "'ll")
_CUT_HERE, _CUT_BEFORE = 1, 2


@cache
def character_classes() -> np.ndarray:
    """Return the class of every code point, using the tokenizer libraries' Unicode tables."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))

    def filter_chars(pattern: str) -> str:
        return normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(all_chars)

    members = {
        "a": filter_chars(r"\p{L}"),
        "0": filter_chars(r"\p{N}"),
        "\n": filter_chars(r"\s"),
    }
    classes = np.zeros(0x110000, np.uint8)
    for name, characters in {**members, **_LETTER_CLASSES, " ": " ", "'": "'"}.items():
        classes[_code_points(characters)] = _CLASSES.index(name)
    return classes


class Splitter:
    """Splits texts into the matches of ``SPLIT_PATTERN``."""

    def __init__(self, classes: np.ndarray):
        self._classes = classes
        symbols = [
            (char, is_text_start)
            for is_text_start in (False, True)
            for char in _CLASSES
        ]
        transitions = [
            [_transition(state, *symbol) for state in _STATES] for symbol in symbols
        ]
        targets = [
            tuple(_STATES.index(target) for target, _ in row) for row in transitions
        ]
        maps = _closure(targets)
        map_ids = {state_map: index for index, state_map in enumerate(maps)}
        self._map_of_symbol = np.array(
            [map_ids[target] for target in targets], np.uint8
        )
        self._composed = _LookupTable(
            [[map_ids[_compose(a, b)] for b in maps] for a in maps]
        )
        self._exit_state = np.array([state_map[0] for state_map in maps], np.uint8)
        self._targets = _LookupTable(targets)
        self._cuts = _LookupTable(
            [[cut_flags for _, cut_flags in row] for row in transitions]
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pieces of all texts as a binary array, and each text's offsets into it."""
        data, offsets = to_bytes(texts)
        # Append a sentinel that starts a new text, which terminates the last real one.
        data = np.append(data, np.uint8(32))
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        symbols = self._classes.take(_code_points(data.tobytes().decode()))
        symbols[np.searchsorted(char_starts, np.unique(offsets))] += len(_CLASSES)
        cut_flags = self._run(symbols)
        is_piece_start = cut_flags & _CUT_HERE != 0
        is_piece_start[:-1] |= cut_flags[1:] & _CUT_BEFORE != 0
        piece_offsets = char_starts[np.flatnonzero(is_piece_start)]
        return to_binaries(data, piece_offsets), np.searchsorted(piece_offsets, offsets)

    def _run(self, symbols: np.ndarray) -> np.ndarray:
        """Run the transducer and return its output flags for every symbol."""
        chunks = np.pad(symbols, (0, -len(symbols) % CHUNK_CHARS)).reshape(
            -1, CHUNK_CHARS
        )
        steps = np.ascontiguousarray(chunks.T)
        states = self._entry_states(steps)
        cut_flags = np.empty_like(steps)
        for index, step in enumerate(steps):
            cut_flags[index], states = self._cuts.at(step, states), self._targets.at(
                step, states
            )
        return cut_flags.T.ravel()[: len(symbols)]

    def _entry_states(self, steps: np.ndarray) -> np.ndarray:
        """Compute each chunk's entry state with a Hillis-Steele scan of the chunks' state maps."""
        maps = np.zeros(steps.shape[1], np.uint8)
        for step in steps:
            maps = self._composed.at(maps, self._map_of_symbol.take(step))
        stride = 1
        while stride < len(maps):
            maps[stride:] = self._composed.at(maps[:-stride], maps[stride:])
            stride *= 2
        return np.append(np.uint8(0), self._exit_state[maps[:-1]])


class _LookupTable:
    """A small uint8 matrix with vectorized lookups."""

    def __init__(self, rows: list):
        self._cells = np.array(rows, np.uint8)

    def at(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return self._cells.take(rows * np.uint16(self._cells.shape[1]) + columns)


def _transition(state: str, char: str, is_text_start: bool) -> tuple[str, int]:
    """Return the next state and flags for a piece starting at this or the previous character."""
    is_partial_contraction = state in ("'r", "'l")
    new_piece_state = "a" if char.isalpha() else char
    if is_text_start:
        return new_piece_state, _CUT_HERE | _CUT_BEFORE * is_partial_contraction
    if state + char in _CONTRACTIONS:
        return "", 0
    if state + char in ("'r", "'l"):
        return state + char, 0
    if is_partial_contraction:
        return new_piece_state, _CUT_BEFORE | _CUT_HERE * (new_piece_state != "a")
    if state.isspace() and char.isspace():
        return char, 0
    # The last character of a whitespace run is split off; if it is a space, it joins the next piece.
    continued_state = new_piece_state.replace("'", "!")
    if state == " ":
        return continued_state, _CUT_BEFORE
    if state == "\n":
        return new_piece_state, _CUT_BEFORE | _CUT_HERE
    return (
        (continued_state, 0)
        if continued_state == state.replace("'", "!")
        else (new_piece_state, _CUT_HERE)
    )


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _closure(generators: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return all state maps reachable by composing ``generators``, starting with the identity."""
    maps = [tuple(range(len(_STATES)))]
    for current_map in maps:
        composed = dict.fromkeys(
            _compose(current_map, generator) for generator in generators
        )
        maps += [state_map for state_map in composed if state_map not in maps]
    return maps


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
