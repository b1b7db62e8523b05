"""Token ids of whole texts, encoding each distinct piece of text once."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: The id that ends every document.
END_ID = 0
#: Pieces a worker remembers at most twice over, and the longest one it remembers (about 200 bytes each).
REMEMBERED, PIECE_CHARS = 250_000, 48
WHITE = r"\s\pZ\x0b\x1c-\x1f\x{85}"
#: Texts that are encoded in one go: with a space before white space or the end, or with the mark used for cuts.
UNCUT = rf" ([{WHITE}]|$)|\x00"
#: Where a token begins in any context, besides a space: at a line's last break, and at punctuation after a letter.
BREAK = rf"\n([^\x00{WHITE}])"
PUNCTUATION = r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}])([!-/:-@\[-`{-~])"


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text once.

    Such a tokenizer first cuts a text into words, punctuation and white space and never joins
    these again, so a text's ids are those of its pieces in a row. Texts repeat most of their
    pieces: each distinct one is encoded once and remembered, and ids are put together by array indexing.
    """

    def __init__(self, model: bytes, remembered: int = REMEMBERED) -> None:
        self._remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._opens[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text its token ids and END_ID; a null text counts as empty."""
        texts = pc.fill_null(texts, "")
        uncut = pc.match_substring_regex(texts, UNCUT)
        marked = pc.replace_substring(pc.if_else(uncut, "", texts), " ", "\x00 ")
        marked = pc.replace_substring_regex(marked, BREAK, "\x00\n\\1")
        split = pc.split_pattern(pc.replace_substring_regex(marked, PUNCTUATION, "\\1\x00\\2"), "\x00")
        coded = split.flatten().dictionary_encode()
        firsts = split.offsets.to_numpy()[:-1] - split.offsets.to_numpy()[0]
        codes = coded.indices.to_numpy().astype(np.int64)
        alone = np.flatnonzero(uncut.to_numpy(zero_copy_only=False))
        codes[firsts[alone]] = len(coded.dictionary) + np.arange(len(alone))
        ids = self._pieces(coded.dictionary.to_pylist()) + self._plain(texts.take(pa.array(alone)).to_pylist())

        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        lengths //= 4
        flat = np.frombuffer(b"".join(ids), dtype="<u4")
        starts = np.cumsum(lengths) - lengths
        taken = lengths[codes]
        ends = np.cumsum(taken)
        tokens = flat[np.repeat(starts[codes] - (ends - taken), taken) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = (ends - taken)[firsts[1:]] if len(firsts) else []
        end = np.array([END_ID], dtype="<u4")
        return [np.concatenate([part, end]) for part in np.split(tokens, cuts)][: len(texts)]

    def _plain(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers."""
        return [array("I", found.ids).tobytes() for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """The same for distinct pieces of text, of which those seen lately are remembered."""
        if len(self._known) > self._remembered:
            self._known, self._before = {}, self._known
        known, before = self._known, self._before
        missing = [piece for piece in pieces if piece not in known]
        known.update((piece, before[piece]) for piece in missing if piece in before)
        words = [piece for piece in missing if piece not in before and piece.startswith(" ")]
        others = [piece for piece in missing if piece not in before and not piece.startswith(" ")]
        fresh = dict(zip([*words, *others], [*self._words(words), *self._plain(others)], strict=True))
        known.update((piece, found) for piece, found in fresh.items() if len(piece) <= PIECE_CHARS)
        return [known[piece] if piece in known else fresh[piece] for piece in pieces]

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of pieces that start with their only space: encoded as one text and cut at tokens with a space."""
        found = self._tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids
        ids = np.array(found, dtype="<u4")
        cuts = [*(4 * np.flatnonzero(self._opens[ids])).tolist(), 4 * len(ids)]
        data = ids.tobytes()
        return [data[start:stop] for start, stop in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=1)
def encoder(model: bytes, remembered: int = REMEMBERED) -> Encoder:
    """The encoder of this worker, kept from task to task."""
    return Encoder(model, remembered)


def read_model(path: str) -> bytes:
    """A tokenizer file's content, which tasks carry with them: about 1.5 MB."""
    with open(path, "rb") as file:
        return file.read()
