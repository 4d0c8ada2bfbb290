"""Token ids of whole texts, from a tokenizer file of the `tokenizers` library.

Natural text repeats its words, and a byte-pair tokenizer treats each word on
its own.  `TextEncoder` cuts the texts of a batch where no token can cross:
before single spaces and line ends between two visible characters, and before
ASCII punctuation after a letter.  The library encodes every distinct piece
once; pieces that are plain words go straight to its byte-pair model.  The ids
equal those of encoding each whole text.  Texts that hold the name of a special
token, which the library takes for the token, are encoded whole.

`TextEncoder` is for tokenizers that drop white space and case and mark word ends;
`byte_level_encoder` is for byte-level ones.
"""

from __future__ import annotations

import base64
import json
import re
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postgrain.llm.wordscan import text_slices

#: Bytes of text encoded at once.
BATCH_BYTES = 8 << 20
#: Distinct pieces whose ids a task keeps; it starts anew beyond that.
KEPT_PIECES = 600_000

#: How byte-level tokenizers split text before merging bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LATIN_LETTERS = [chr(c) for c in (*range(65, 91), *range(97, 123), *range(0xC0, 0x100)) if chr(c).isalpha()]
_PLAIN_WORD = re.compile(f"[ \n]?[{''.join(_LATIN_LETTERS)}]+")

_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))

# First bytes of the UTF-8 characters among which white space occurs, with their lengths.
_TWO_BYTE_SPACE, _THREE_BYTE_SPACES = 0xC2, (0xE1, 0xE2, 0xE3)


def _marks(data: np.ndarray) -> np.ndarray:
    """Positions of ASCII punctuation after a letter."""
    at = np.flatnonzero(_PUNCTUATION[data])
    at = at[at >= 2]
    before, lead = data[at - 1], data[at - 2]
    letter = ((before | 0x20) >= 0x61) & ((before | 0x20) <= 0x7A)
    return at[letter | ((lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7))]


def _blanks(data: np.ndarray) -> np.ndarray:
    """Positions of single blanks between two characters that aren't white space."""
    at = np.flatnonzero((data == 0x20) | (data == 0x0A))
    at = at[(at >= 3) & (at < len(data) - 1)]
    before, after = data[at - 1], data[at + 1]
    sure = (before > 0x20) & (after > 0x20) & (before != 0x7F) & (after != _TWO_BYTE_SPACE)
    sure &= ~np.isin(after, _THREE_BYTE_SPACES)
    sure &= (before < 0x80) | ((data[at - 2] != _TWO_BYTE_SPACE) & ~np.isin(data[at - 3], _THREE_BYTE_SPACES))
    return at[sure]


class TextEncoder:
    """Encodes Arrow string arrays with the tokenizer file at `path`."""

    def __init__(self, path: str, end_id: int | None = None):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._end = [] if end_id is None else [end_id]
        letters = {c: self._model_form(c) for c in _LATIN_LETTERS}
        if any(letters[c] != c.lower() for c in string.ascii_letters):
            raise ValueError(f"{path} keeps case")
        self._letters = str.maketrans(letters | {" ": "", "\n": ""})
        self._forget()

    def _model_form(self, letter: str) -> str:
        """A letter as the byte-pair model gets it, after the tokenizer's own steps."""
        steps = self._tokenizer
        text = steps.normalizer.normalize_str(letter) if steps.normalizer else letter
        return "".join(part for part, _ in steps.pre_tokenizer.pre_tokenize_str(text))

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        merge, letters, plain = self._tokenizer.model.tokenize, self._letters, _PLAIN_WORD.fullmatch
        found, rest = [], []
        for i, piece in enumerate(pieces):
            word = piece.lstrip(" \n")
            if not (word.isascii() and word.isalpha()):  # ASCII words are in lower case already
                word = piece.translate(letters) if plain(piece) else ""
            if word:
                found.append([token.id for token in merge(word)])
            else:
                found.append([])
                rest.append(i)
        encoded = self._tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)
        for i, e in zip(rest, encoded, strict=True):
            found[i] = e.ids
        return found

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._ids = np.zeros(1 << 20, dtype=np.uint32)
        self._bounds = np.zeros(KEPT_PIECES + 1, dtype=np.int64)

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Number of each distinct piece among those kept, encoding the new ones."""
        if len(self._place) + len(pieces) > len(self._bounds) - 1:
            self._forget()
            self._bounds = np.zeros(max(KEPT_PIECES, len(pieces)) + 1, dtype=np.int64)
        new = [piece for piece in pieces if piece not in self._place]
        if new:
            found = self._encode_pieces(new)
            first = len(self._place)
            ends = self._bounds[first] + np.cumsum([len(ids) for ids in found])
            while ends[-1] > len(self._ids):
                self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
            self._ids[self._bounds[first] : ends[-1]] = np.fromiter(
                chain.from_iterable(found), dtype=np.uint32, count=int(ends[-1] - self._bounds[first]))
            self._bounds[first + 1 : first + 1 + len(new)] = ends
            self._place.update(zip(new, range(first, first + len(new)), strict=True))
        return np.fromiter(map(self._place.__getitem__, pieces), dtype=np.int64, count=len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids) of the texts in order; null counts as empty."""
        offsets, ids = [np.zeros(1, dtype=np.int64)], []
        for _, part in text_slices(texts, BATCH_BYTES):
            part_offsets, part_ids = self._encode_whole(part)
            offsets.append(part_offsets[1:] + offsets[-1][-1])
            ids.append(part_ids)
        return np.concatenate(offsets), np.concatenate(ids) if ids else np.zeros(0, dtype=np.uint32)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As `_encode_part`, with special tokens where texts name them."""
        named = np.zeros(len(texts), dtype=bool)
        for name in self._special:
            named |= pc.fill_null(pc.match_substring(texts, name), False).to_numpy(zero_copy_only=False)
        if not named.any():
            return self._encode_part(texts)
        offsets, ids = self._encode_part(pc.if_else(pa.array(named), pa.scalar("", texts.type), texts))
        rows = np.split(ids, offsets[1:-1])
        for i in np.flatnonzero(named):
            found = self._tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids
            rows[i] = np.array(found + self._end, dtype=np.uint32)
        return np.concatenate([[0], np.cumsum([len(row) for row in rows])]), np.concatenate(rows)

    def _encode_part(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        size, first = int(bounds[-1] - bounds[0]), int(bounds[0])
        raw = _LOWER[np.frombuffer(data, dtype=np.uint8, count=size, offset=first)] if size else np.zeros(0, np.uint8)
        bounds = bounds - first
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[_blanks(raw)] = edge[_marks(raw)] = edge[bounds] = True
        starts = np.flatnonzero(edge)
        lengths = np.zeros(max(len(starts) - 1, 0), dtype=np.int64)
        if len(lengths):
            pieces = pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(starts), pa.py_buffer(raw)])
            coded = pieces.dictionary_encode()
            place = self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
            begin, lengths = self._bounds[place], self._bounds[place + 1] - self._bounds[place]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        text_ends = ends[np.searchsorted(starts, bounds)]
        extra = len(self._end)
        offsets = text_ends + extra * np.arange(len(bounds))
        ids = np.empty(int(offsets[-1]), dtype=np.uint32)
        if extra:
            ids[offsets[1:] - 1] = self._end[0]
        if ends[-1]:
            source = np.repeat((begin - ends[:-1]).astype(np.int32), lengths)
            source += np.arange(ends[-1], dtype=np.int32)
            inner = np.ones(len(ids), dtype=bool)  # all places but those of the end ids
            if extra:
                inner[offsets[1:] - 1] = False
            ids[inner] = self._ids[source]
        return offsets, ids


@lru_cache(maxsize=1)
def text_encoder(path: str, end_id: int) -> TextEncoder:
    """The encoder of a Python worker, which later tasks find with the pieces that it has kept."""
    return TextEncoder(path, end_id)


@lru_cache(maxsize=1)
def byte_level_encoder(path: str):
    """A function from a text to its ids (numpy), for the byte-level vocabulary in a `.tiktoken` rank file.
    The tokenizer file of the same name beside it lists the special tokens."""
    import tiktoken

    with open(path.removesuffix(".tiktoken") + ".json", encoding="utf-8") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
