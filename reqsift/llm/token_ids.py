"""Token ids of whole texts with a tokenizer file, each distinct word encoded once per worker.

The tokenizers used here never merge across the gap between two words, nor between
a word and the punctuation after it: a piece is at most one space with the word that
follows, or a run of white space. So the ids of a text are the ids of its pieces in a row, and natural text repeats its
pieces. Ids are held as little-endian unsigned 32-bit integers in ``bytes``.
"""

from __future__ import annotations

import functools
import itertools
import os
import re

import numpy as np

CACHED_PIECES = 600_000

# Unicode's white space, which the tokenizers' own patterns split on.
_WHITE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A run of letters before white space or plain punctuation is a piece of its own in every tokenizer here.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PIECES = re.compile(f" ?[{_LETTERS}]+(?=[.,!?;:{_WHITE}])| ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


class TokenEncoder:
    """Encodes texts with the tokenizer in ``path``, without special tokens of its own."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None, end_id: int | None = None) -> bytes:
        """The ids of ``text`` (null: empty), then ``end_id`` if given."""
        text = text or ""
        if any(token in text for token in self.added):
            # Such a token changes how the white space before it is split.
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
            return ids if end_id is None else ids + int(end_id).to_bytes(4, "little")
        pieces = _PIECES.findall(text)
        new = set(pieces).difference(self.known)
        if new:
            if len(self.known) + len(new) > CACHED_PIECES:
                # Frequent pieces turn up first, so the older half is the one worth keeping.
                self.known = dict(itertools.islice(self.known.items(), CACHED_PIECES // 2))
                new = set(pieces).difference(self.known)
            new = list(new)
            for piece, got in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.known[piece] = np.array(got.ids, dtype="<u4").tobytes()
        ids = b"".join(map(self.known.__getitem__, pieces))
        return ids if end_id is None else ids + int(end_id).to_bytes(4, "little")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder per tokenizer file and Python worker."""
    return TokenEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
