"""Token ids of texts by way of their words, each of which is encoded once and then remembered."""

from __future__ import annotations

from collections.abc import Callable

#: Words after which those not seen since as many words ago are forgotten; with their ids they take about 120 MB.
REMEMBERED = 500_000
#: Longer words are encoded every time they occur.
LONGEST = 64


class WordIds:
    """Joins the remembered ids of words; ``encode`` turns new words into bytes of their ids."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode, self.known, self.older = encode, {}, {}

    def __call__(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its words, as the bytes of one array."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = set().union(*texts).difference(known)
        if older:
            again = new.intersection(older)
            known.update(zip(again, map(older.__getitem__, again)))
            new -= again
        new = list(new)
        known.update(zip(new, self.encode(new)))
        out = [b"".join(map(known.__getitem__, words)) for words in texts]
        for word in new:
            if len(word) > LONGEST:
                del known[word]
        return out
