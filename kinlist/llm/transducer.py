"""Byte-pair encoding (BPE) merges as a lazily determinised finite-state transducer.

A state represents the pending bytes that have not been tokenized yet. For any continuation, the
final encoding has a token boundary at a position where the remaining pending bytes are a prefix of
some token, and merges never cross a final boundary. Once all such positions yield the same first
token, that token cannot change and the transition emits it. The lookahead therefore depends only
on the vocabulary, not on the input length.
"""

import base64
import json
import math
from dataclasses import dataclass
from pathlib import Path

# Transition cache limit per worker. Exceeding it clears the cache, which does not affect results.
MAX_TRANSITIONS = 600_000

# State ids are multiples of 256, so state + byte is a unique transition key.
_PIECE_START, _AFTER_TOKEN = 0, 256


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    Attributes:
        ids: Mapping from token to id.
        pair_ranks: The priority of each merge. If None, merges are ranked by the id of the merged
            token, and a piece found in the vocabulary is encoded directly as that token.
        special_strings: Strings that are encoded as a single token wherever they occur in a text.
    """

    ids: dict[bytes, int]
    pair_ranks: dict[tuple[bytes, bytes], int] | None = None
    special_strings: tuple[str, ...] = ()

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Read a ``.tiktoken`` file: one base64 token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    @classmethod
    def from_json(cls, path: str) -> "Vocabulary":
        """Read a plain byte-level BPE vocabulary in the ``tokenizers`` JSON format."""
        spec = json.loads(Path(path).read_bytes())
        _require_plain_byte_level(spec, path)
        # This format stores printable bytes as is and maps the rest to code points from U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)).difference(printable)), 0x100)
        )

        def decode_token(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        model = spec["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                decode_token(token): token_id
                for token, token_id in model["vocab"].items()
            },
            {
                (decode_token(left), decode_token(right)): rank
                for rank, (left, right) in enumerate(merges)
            },
            tuple(token["content"] for token in spec["added_tokens"]),
        )

    def merge(self, data: bytes) -> list[bytes]:
        """Tokenize a short byte string by repeatedly merging the leftmost lowest-rank pair."""
        parts = [data[index : index + 1] for index in range(len(data))]
        ranks = list(map(self._rank, parts, parts[1:]))
        while ranks and (min_rank := min(ranks)) < math.inf:
            pos = ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del ranks[pos]
            if pos:
                ranks[pos - 1] = self._rank(parts[pos - 1], parts[pos])
            if pos < len(ranks):
                ranks[pos] = self._rank(parts[pos], parts[pos + 1])
        return parts

    def _rank(self, left: bytes, right: bytes) -> float:
        if self.pair_ranks is None:
            return self.ids.get(left + right, math.inf)
        return self.pair_ranks.get((left, right), math.inf)


class MergeTransducer:
    """Encodes pieces as token ids. Transitions are computed on first use and cached.

    If ``counting`` is true, transitions output token counts instead of ids.
    """

    def __init__(self, vocabulary: Vocabulary, counting: bool = False):
        self._vocabulary = vocabulary
        self._silence = 0 if counting else ()
        self._labels = {
            token: 1 if counting else (id_,) for token, id_ in vocabulary.ids.items()
        }
        self._prefixes = {
            token[:end] for token in vocabulary.ids for end in range(len(token) + 1)
        }
        self._forget()

    def run(self, piece: bytes) -> tuple[int, ...] | int:
        """Return the token ids for a piece, or the token count in counting mode."""
        if len(self._transitions) > MAX_TRANSITIONS:
            self._forget()
        state, output = self._walk(_PIECE_START, piece)
        if (final_output := self._final_outputs[state >> 8]) is None:
            final_output = self._final_outputs[state >> 8] = self._flush(state)
        return output + final_output

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any state built so far."""
        return max(map(len, self._undecided))

    def _forget(self) -> None:
        self._transitions = {}
        self._undecided = [b"", b""]
        # For each state, the length of the first token of every prefix of its pending bytes.
        self._heads = ["", ""]
        self._final_outputs = [self._silence, self._silence]
        self._is_whole_piece = [True, False]

    def _walk(self, state: int, data: bytes) -> tuple[int, tuple[int, ...] | int]:
        if len(data) > 1024:
            # Split long inputs in half to avoid copying a large output at every byte.
            state, left_output = self._walk(state, data[: len(data) // 2])
            state, right_output = self._walk(state, data[len(data) // 2 :])
            return state, left_output + right_output
        get_transition = self._transitions.get
        output = self._silence
        for byte in data:
            state, emitted = get_transition(state + byte) or self._determinise(
                state, byte
            )
            output += emitted
        return state, output

    def _determinise(self, state: int, byte: int) -> tuple[int, tuple[int, ...] | int]:
        data = self._undecided[state >> 8] + bytes([byte])
        first_token = self._vocabulary.merge(data)[0]
        lengths = self._heads[state >> 8] + chr(len(first_token))
        prefixes = self._prefixes
        if data in prefixes or any(
            length != lengths[-1] and data[end:] in prefixes
            for end, length in enumerate(lengths, 1)
        ):
            transition = len(self._undecided) << 8, self._silence
            self._undecided.append(data)
            self._heads.append(lengths)
            self._final_outputs.append(None)
            self._is_whole_piece.append(self._is_whole_piece[state >> 8])
        else:
            next_state, suffix_output = self._walk(
                _AFTER_TOKEN, data[len(first_token) :]
            )
            transition = next_state, self._labels[first_token] + suffix_output
        self._transitions[state + byte] = transition
        return transition

    def _flush(self, state: int) -> tuple[int, ...] | int:
        data = self._undecided[state >> 8]
        uses_id_ranks = self._vocabulary.pair_ranks is None
        if uses_id_ranks and self._is_whole_piece[state >> 8] and data in self._labels:
            return self._labels[data]
        return sum(
            map(self._labels.__getitem__, self._vocabulary.merge(data)), self._silence
        )


def _require_plain_byte_level(spec: dict, path: str) -> None:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
