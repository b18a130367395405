"""Token ids of whole texts, with a bounded memory of words already encoded."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: A byte-level BPE vocabulary never joins characters across a space that precedes a non-space,
#: so the pieces between such places can be encoded one by one.
_CUT = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")
_KEPT_PIECES = 200_000
_MARKS = ".,!?;:*&$%#"
#: Up to here, what counts as a letter is the same in all versions of Unicode in use.
_LAST_LETTER = "\u0530"


def _pieces(text: str) -> list[str]:
    """The text cut at those places, without the space at each cut. The first
    piece has a space put in front instead, which tells it from the others."""
    pieces = _CUT.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
    pieces[0] = " " + pieces[0]
    return pieces


def default_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_alphabet() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte:
    printable ones stand for themselves, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class _Vocabulary:
    """A tokenizers file and the ids, as bytes, of pieces seen before."""

    def __init__(self, path: str, plain: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.spelling = {byte: char for char, byte in byte_alphabet().items()}
        self.marks = lru_cache(10_000)(lambda marks: self.encode(marks).tobytes())

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _word(self, text: str, before: str = "Ġ") -> bytes | None:
        """Ids of a word of letters, perhaps with marks behind it, after a
        space (`before`) or not; None for any other text. A vocabulary of this
        kind joins no letter with a mark, and a word is one unit of byte-pair
        encoding."""
        word = text.rstrip(_MARKS)
        if not word.isalpha() or not (word.isascii() or max(word) < _LAST_LETTER):
            return None
        ids = before and self.known.get(word)
        if not ids:
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.spelling)
            ids = array("i", [token.id for token in self.model.tokenize(before + spelled)]).tobytes()
        return ids if len(word) == len(text) else ids + self.marks(text[len(word):])

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces: words, two words with a line end between them,
        and anything else as the tokenizer does it."""
        for piece in pieces:
            first, line_end, second = piece.partition("\n")
            parts = [self._word(first)]
            if line_end:
                parts += [self.marks("\n"), self._word(second, before="")]
            if None in parts:
                parts = [self.encode(piece[1:] if piece[0] == " " else " " + piece).tobytes()]
            self.known[piece] = b"".join(parts)


_vocabulary = lru_cache(2)(_Vocabulary)


class TokenCoder:
    """Encodes texts with a tokenizers file, loaded once in each process.

    A control string of the vocabulary that stands in a text gives its own id,
    as the tokenizers library does by default; with `plain` it is ordinary text."""

    def __init__(self, path: str, plain: bool = False):
        self.path, self.plain = path, plain

    def encode(self, texts: pa.Array, end_id: int | None = None) -> list[np.ndarray]:
        """Ids of each text, then `end_id` if there is one; a null text counts as empty."""
        vocabulary = _vocabulary(self.path, self.plain)
        end = b"" if end_id is None else np.int32(end_id).tobytes()
        texts = [text or "" for text in texts.to_pylist()]
        whole = {i for i, text in enumerate(texts) if any(map(text.__contains__, vocabulary.special))}
        split = [[] if i in whole or not text else _pieces(text) for i, text in enumerate(texts)]
        new = set().union(*split).difference(vocabulary.known)
        vocabulary.learn(new)
        out = [np.frombuffer(b"".join([*map(vocabulary.known.__getitem__, pieces), end]), np.int32) for pieces in split]
        for i in whole:
            out[i] = np.concatenate((vocabulary.encode(texts[i]), out[i]))
        if len(vocabulary.known) > _KEPT_PIECES:
            for piece in new:
                del vocabulary.known[piece]
        return out

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether its text ends a sentence or a line."""
        tokenizer = _vocabulary(self.path, self.plain).tokenizer
        texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())])
        return np.array([text.rstrip(" ").endswith((".", "!", "?", "\n")) for text in texts])
