"""Token ids of texts by a byte-level BPE vocabulary file, as the tokenizers library gives them.

The vocabulary's split pattern never joins text across a space that stands between two other
characters, so a text is cut there and each piece's ids are kept for the next time the piece occurs.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cache

import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies, as published with them.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CUT = re.compile(r"(?<=\S)(?= \S)")
_REMEMBERED = 500_000


def _bytes_by_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes texts without adding special tokens; special strings inside texts are recognised."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        bytes_of = _bytes_by_character()
        ranks = {
            bytes(bytes_of[c] for c in token): rank
            for token, rank in json.loads(definition)["model"]["vocab"].items()
            if token not in self.special
        }
        self.ranked = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes | None] = {}

    def _piece(self, piece: str) -> bytes:
        if any(s in piece for s in self.special):
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        else:
            ids = self.ranked.encode_ordinary(piece)
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as unsigned 32-bit numbers in the machine's (little-endian) order."""
        if "\0" not in text:
            pieces = text.replace(" ", "\0 ").split("\0")
            if (found := self._joined(pieces, checked=False)) is not None:
                return found
        return self._joined(_CUT.split(text), checked=True)

    def _joined(self, pieces: list[str], checked: bool) -> bytes | None:
        """None if a piece not yet checked ends or begins in more white space than one space."""
        known, out = self.known, []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                if not checked and piece and (piece[-1].isspace() or piece[:2].isspace() and len(piece) > 1):
                    return None
                ids = self._piece(piece)
                if len(piece) < 64:
                    if len(known) >= _REMEMBERED:
                        known.clear()
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)


@cache
def byte_bpe(definition: str) -> ByteBpe:
    """One encoder per Python process, so that what it remembers serves all of a worker's tasks."""
    return ByteBpe(definition)
