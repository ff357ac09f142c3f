"""Fast token ids: the tokenizers library encodes each distinct piece of text once a worker.

Both kinds of tokenizer used here split a text by a pattern before merging, so a text can be cut at any
place where that pattern always cuts, and the ids of the parts joined.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Callable, Iterable
from string import ascii_letters

import numpy as np

TOKENIZER_DIR = "TOKENIZER_DIR"

_WS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_MARK = "!-&(-/:-@\\[-`{-~"
WITH_SPACES = re.compile(f" ?(?:[{_LETTER}]++(?=[{_MARK}{_WS}]|$)|[{_MARK}]++(?=[{_LETTER}{_WS}]|$)|[^{_WS}]+)"
                         f"|[{_WS}]+(?![^{_WS}])|[{_WS}]+")
"""Cuts for tokenizers that keep white space and join one space to the word behind it."""
WITHOUT_SPACES = re.compile(f"[{_LETTER}]++(?=[{_MARK}{_WS}]|$)|[{_MARK}]++(?=[{_LETTER}{_WS}]|$)|[^{_WS}]+")
"""Cuts for tokenizers that drop white space."""

MOST_PIECES = 300_000
"""Pieces that a worker remembers at most; beyond that it keeps the half that texts hold most often."""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's file; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ[TOKENIZER_DIR], name), encoding="utf-8") as file:
        return file.read()


class _Places(dict):
    """Numbers pieces of text in the order in which they are first asked for; ``fresh`` lists the new ones."""

    def __init__(self, pieces: Iterable[str] = ()):
        super().__init__(zip(pieces, itertools.count()))
        self.fresh: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = place = len(self)
        self.fresh.append(piece)
        return place


class PieceTokenizer:
    """Encodes texts by looking up their pieces; ids equal those of the whole text."""

    def __init__(self, definition: str, cut: re.Pattern[str]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        specials = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(specials), re.IGNORECASE) if specials else None
        self.cut = cut.findall
        self.letters = self._reading_of_letters()
        self.places = _Places()
        self.ids, self.ends, self.seen = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _reading_of_letters(self) -> Callable[[str], str] | None:
        """How the tokenizer's normalizer changes ASCII letters; none if it or the splitting does more to them."""
        letters, normalizer, splitter = ascii_letters * 2, self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        read = normalizer.normalize_str(letters) if normalizer else letters
        if splitter and [part for part, _ in splitter.pre_tokenize_str(read)] != [read]:
            return None
        return next((f for f in (str, str.lower) if f(letters) == read), None)

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece. Words of ASCII letters go straight to the merging, which takes half the time."""
        merge, letters = self.tokenizer.model.tokenize, self.letters
        plain = [letters is not None and x.isascii() and x.isalpha() for x in pieces]
        others = iter(self.tokenizer.encode_batch_fast([x for x, p in zip(pieces, plain, strict=True) if not p],
                                                       add_special_tokens=False))
        return [[t.id for t in merge(letters(x))] if p else next(others).ids for x, p in zip(pieces, plain, strict=True)]

    def _forget(self) -> None:
        """Keep the pieces seen most often. Their counts are halved, so that those of earlier texts fade."""
        kept = np.sort(np.argsort(-self.seen, kind="stable")[:MOST_PIECES // 2])
        pieces = list(self.places)
        self.ids, sizes = self._ids_of(kept), np.diff(self.ends)[kept]
        self.places = _Places(pieces[i] for i in kept)
        self.ends, self.seen = np.concatenate(([0], np.cumsum(sizes))), self.seen[kept] // 2

    def _ids_of(self, places: np.ndarray) -> np.ndarray:
        """The ids of the pieces with these numbers, joined."""
        starts = self.ends[places]
        size = self.ends[places + 1] - starts
        ends = np.cumsum(size)
        return self.ids[np.repeat(starts - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]

    def _learn(self) -> None:
        fresh = self.places.fresh
        if not fresh:
            return
        ids, sizes = [self.ids], []
        for at in range(0, len(fresh), 8192):
            found = self._encode_pieces(fresh[at:at + 8192])
            sizes += map(len, found)
            ids.append(np.fromiter((i for own in found for i in own), np.uint32))
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(np.array(sizes, np.int64))))
        self.places.fresh = []

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one text; null gives none."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.places) > MOST_PIECES:
            self._forget()
        look, whole, places = self.places.__getitem__, {}, []
        for i, text in enumerate(texts):
            if text and self.special and "<" in text and self.special.search(text):
                whole[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                text = None
            pieces = self.cut(text or "")
            places.append(np.fromiter(map(look, pieces), np.int64, len(pieces)))
        self._learn()
        seen = np.bincount(np.concatenate([self.ends[:0], *places]), minlength=len(self.places))
        seen[:len(self.seen)] += self.seen
        self.seen = seen
        return [whole[i] if i in whole else self._ids_of(own) for i, own in enumerate(places)]


@functools.lru_cache(maxsize=2)
def piece_tokenizer(definition: str, keeps_spaces: bool) -> PieceTokenizer:
    """The worker's tokenizer of this definition, with the pieces that earlier tasks have looked up."""
    return PieceTokenizer(definition, WITH_SPACES if keeps_spaces else WITHOUT_SPACES)
