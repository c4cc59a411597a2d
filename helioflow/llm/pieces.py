"""Text pieces that tokenize on their own, and a cache of what they become.

Natural text repeats its words, so tokenizing each distinct piece once per Python
worker and looking it up afterwards costs a fraction of encoding every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Iterator

#: Distinct pieces kept per generation; at most two generations are held.
CACHED_PIECES = 150_000
#: Longer pieces are encoded each time, so that no huge "word" stays in memory.
LONGEST_CACHED = 200

_TWO_SPACES = re.compile(r"\s\s|\0")


def spaced_pieces(text: str) -> list[str] | None:
    """Pieces for tokenizers that put a space before its word and never join across one.

    Cuts before single spaces and around single line ends. None if white space
    follows white space somewhere: a run's last space belongs to the next word.
    """
    if _TWO_SPACES.search(text):
        return None
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class PieceCache:
    """What pieces became; rarely used ones fall out.

    Two generations: when the young one is full it becomes the old one, and what is
    asked for again moves back. Nothing here refers to the cache's owner, so both go as
    soon as the owner is let go.
    """

    def __init__(self, most: int = CACHED_PIECES) -> None:
        self.most = most
        self.young: dict[str, object] = {}
        self.old: dict[str, object] = {}

    def look_up(self, pieces: Collection[str], encode: Callable[[list[str]], Iterable]) -> list:
        """What each of the distinct ``pieces`` becomes; ``encode`` gets all new ones at once."""
        found = list(map(self.young.get, pieces))
        missing = [(at, piece, self.old.get(piece)) for at, (piece, value) in enumerate(zip(pieces, found, strict=True)) if value is None]
        new = [piece for _, piece, value in missing if value is None]
        encoded = iter(encode(new) if new else ())
        for at, piece, value in missing:
            found[at] = value = next(encoded) if value is None else value
            if len(piece) <= LONGEST_CACHED:
                self.young[piece] = value
        if len(self.young) > self.most:
            self.old, self.young = self.young, {}
        return found


def by_bytes(texts: Iterable[str | None], most: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``most`` characters; NULL as the empty text."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group
