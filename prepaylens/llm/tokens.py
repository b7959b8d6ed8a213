"""Encode whole texts with a tokenizer file, spending the tokenizer once per distinct word.

Byte-pair encoders first cut a text into words and encode each by itself.  A
single blank or line feed between two characters that aren't white space is
always such a cut.  Texts are split there, each distinct stretch is encoded once
by the tokenizer, and its ids are looked up afterwards.  The ids equal those of
encoding the whole text at once.
"""

from __future__ import annotations

import os
import re

import numpy as np

#: For texts with other white space: cuts before a blank or line feed between word characters.
CUT = re.compile(r"(?<=[\w.,;:!?])(?=[ \n]\w)")

#: Characters that a Python worker remembers before it starts afresh; each stretch of text counts as 24 more.
REMEMBERED = 48_000_000

#: A private-use character that separates stretches handed to the tokenizer together.
MARK = "\ue000"


def tokenizer_json(path: str | None, name: str) -> str:
    """The tokenizer file's content; ``path`` is the file, or None for ``name`` in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def vocabulary_size(tokenizer: str) -> int:
    """Number of ids that the tokenizer can give."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer).get_vocab_size()


def _plain(part: str) -> bool:
    """Whether a part between two blanks neither begins nor ends with white space (a leading line feed aside)."""
    part = part[1:] if part[:1] == "\n" else part
    return part != "" and not part[0].isspace() and not part[-1].isspace()


class Encoder:
    """Texts to token ids, as little-endian unsigned 32-bit bytes, with an end id appended.

    ``known`` maps a stretch of text to its ids.  A stretch stands for itself with
    a blank before it, unless it begins with a line feed.
    """

    def __init__(self, tokenizer: str, end_id: int | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.end = b"" if end_id is None else int(end_id).to_bytes(4, "little")
        self.line_feed = 4 * len(self._ids("\n"))
        self.mark = self._ids(" " + MARK)
        self.known: dict[str, bytes] = {}
        self.size = 0
        self.stops: dict[str, bytes] = {}
        self.joined: dict[str, bool] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _joins(self, letter: str) -> bool:
        """Whether a sign behind this character may be encoded along with it.

        Normalising turns some letters into a letter and a combining mark, which joins the sign.
        """
        if letter not in self.joined:
            normal = self.tokenizer.normalizer
            text = normal.normalize_str(letter) if normal else letter
            self.joined[letter] = not (letter.isalnum() and text[-1:].isalnum())
        return self.joined[letter]

    def _learn(self, parts: list[str]) -> None:
        """Add the ids of new stretches; full stops and commas after a word are looked up apart from it."""
        known, cut = self.known, []
        for p in parts:
            word = p.rstrip(".,")
            self.size += len(p) + 24
            cut.append((p, word, p[len(word) :]) if word and not self._joins(word[-1]) else (p, p, ""))
        ids = self._separate([w for w in dict.fromkeys(w for _, w, _ in cut) if w not in known])
        for p, word, end in cut:
            if end not in self.stops:
                self.stops[end] = self._ids("a" + end)[len(self._ids("a")) :].tobytes()
            known[p] = (ids.get(word) or known.get(word, b"")) + self.stops[end]

    def _separate(self, parts: list[str]) -> dict[str, bytes]:
        """The ids of each stretch, from a few long calls of the tokenizer."""
        out = {}
        for p in [p for p in parts if MARK in p]:
            out[p] = self._ids(p if p[0] == "\n" else " " + p).tobytes()
        parts = [p for p in parts if p not in out]
        for at in range(0, len(parts), 5000):
            some = parts[at : at + 5000]
            ids = self._ids("".join([f" {MARK}{p}" if p[0] == "\n" else f" {MARK} {p}" for p in some]))
            found = np.ones(len(ids) - len(self.mark) + 1, bool)
            for k, i in enumerate(self.mark):
                found &= ids[k : k + len(found)] == i
            starts = np.flatnonzero(found)
            raw, ends = ids.tobytes(), [*(starts[1:] * 4).tolist(), 4 * len(ids)]
            for p, a, b in zip(some, ((starts + len(self.mark)) * 4).tolist(), ends, strict=True):
                out[p] = raw[a:b]
        return out

    def encode(self, texts: list[bytes]) -> list[bytes]:
        out = []
        for at in range(0, len(texts), 256):
            if self.size > REMEMBERED:
                self.known.clear()
                self.size = 0
            known, block = self.known, []
            for text in texts[at : at + 256]:
                text = text.decode("utf-8", "replace")
                parts = ("\n" + text).replace("\n", " \n").split(" ")[1:]
                head = None
                if not all(map(_plain, [p for p in parts if p not in known])):
                    head, *parts = CUT.split(text)
                    parts = [p[1:] if p[0] == " " else p for p in parts]
                block.append((head, parts))
            self._learn(list(set().union(*(parts for _, parts in block)).difference(known)))
            for head, parts in block:
                ids = b"".join([known[p] for p in parts])
                out.append((ids[self.line_feed :] if head is None else self._ids(head).tobytes() + ids) + self.end)
        return out


_encoders: dict[tuple[int, int | None], Encoder] = {}


def encoder(tokenizer: str, end_id: int | None) -> Encoder:
    """One encoder per Python worker and tokenizer, so that tasks share what it has learnt."""
    key = (hash(tokenizer), end_id)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(tokenizer, end_id)
    return _encoders[key]
