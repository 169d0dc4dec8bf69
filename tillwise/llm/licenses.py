"""Short license notices in texts, also with small errors.

Texts and notices are compared as lower-case words with one space between. A
notice that may have k errors is cut into k + 1 pieces: one of them stands
unchanged wherever the notice does. Exact search for the pieces finds the few
places where a bounded-error match can lie, and only those are matched.
"""

from __future__ import annotations

import functools
from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import ALPHANUMERIC, text_bytes

#: Phrases that name a license if they stand word for word.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Notices that may have errors: text and label. Words in capitals and numbers tell licenses apart and may have none.
NOTICES = [
    ("released under the MIT license", "mit"),
    ("licensed under the MIT license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("licensed under the APACHE license version 2 0", "apache-2"),
    ("licensed under the APACHE license version 1 1", "apache-1.1"),
    ("licensed under CC BY 4 0", "cc-by"),
    ("licensed under CC BY NC 4 0", "cc-by-nc"),
    ("licensed under CC BY ND 4 0", "cc-by-nd"),
    ("licensed under CC BY SA 4 0", "cc-by-sa"),
    ("creative commons attribution NONCOMMERCIAL", "cc-by-nc"),
    ("creative commons attribution NODERIVATIVES", "cc-by-nd"),
    ("creative commons attribution SHAREALIKE", "cc-by-sa"),
    ("licensed under the gnu general public license version 1", "gpl-1"),
    ("licensed under the gnu general public license version 2", "gpl-2"),
    ("licensed under the gnu general public license version 3", "gpl-3"),
    ("licensed under the gnu LESSER general public license", "lgpl"),
    ("licensed under the gnu AFFERO general public license", "agpl"),
    ("licensed under the MPL license", "mpl"),
    ("subject to the terms of the MOZILLA public license", "mpl"),
    ("redistribution and use in source and binary forms with or without modification", "bsd"),
]
_FOLD = bytes((x + 32 if 65 <= x <= 90 else x) if ALPHANUMERIC[x] else 32 for x in range(256))
_MATCH = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("errors", pa.int32()), ("text", pa.string())])
_RESULT = "struct<n_words: long, phrases: array<struct<label: string, first_word: long>>, notices: array<struct<label: string, first_word: long, n_words: long, errors: int, text: string>>>"


@dataclass
class NoticeSearch:
    """Finds phrases word for word and notices with up to one error for every ``letters`` characters."""

    phrases: dict[str, str] = field(default_factory=lambda: dict(PHRASES))
    notices: Sequence[tuple[str, str]] = tuple(NOTICES)
    letters: int = 12

    def __post_init__(self) -> None:
        self.patterns, self.pieces = [], defaultdict(list)
        for number, (notice, label) in enumerate(self.notices):
            text = notice.lower().encode()
            names = [word.lower().encode() for word in notice.split() if word.isupper() or word.isdigit()]
            errors = len(text) // self.letters
            cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                self.pieces[text[a:b]].append((number, a))
            self.patterns.append((regex.compile(b"(?b)(?:" + regex.escape(text) + b"){e<=%d}" % errors), len(text), errors, names, label))

    def find(self, text: bytes) -> dict:
        """Words, phrases and notices of one text."""
        words = text.translate(_FOLD).split()
        line = b" " + b" ".join(words) + b" "
        spaces = functools.cache(lambda: np.flatnonzero(np.frombuffer(line, np.uint8) == 32))  # one before each word
        phrases = []
        for phrase, label in self.phrases.items():
            sought = b" " + phrase.encode() + b" "
            at = line.find(sought)
            while at >= 0:
                phrases.append({"label": label, "first_word": int(np.searchsorted(spaces(), at))})
                at = line.find(sought, at + 1)
        return {"n_words": len(words), "phrases": phrases, "notices": self._notices(line, spaces)}

    def _notices(self, line: bytes, spaces: Callable[[], np.ndarray]) -> list[dict]:
        places = defaultdict(set)
        for piece, owners in self.pieces.items():
            at = line.find(piece)
            while at >= 0:
                for number, offset in owners:
                    places[number].add(at - offset)
                at = line.find(piece, at + 1)
        found = []
        for number, starts in places.items():
            pattern, size, errors, names, label = self.patterns[number]
            done = -1
            for start in sorted(starts):
                low = max(done, start - errors, 0)
                match = pattern.search(line, low, min(len(line), start + size + errors)) if start >= done else None
                if match and _named(line, match.start(), match.end(), names):
                    done = match.end()
                    found.append((sum(match.fuzzy_counts), match.start(), match.end(), label))
        # where matches overlap, the one with the fewest errors stands
        kept: list[tuple] = []
        for errors, a, b, label in sorted(found):
            at = bisect(kept, (a,))
            if (not at or kept[at - 1][1] <= a) and (at == len(kept) or b <= kept[at][0]):
                kept.insert(at, (a, b, errors, label))
        return [self._row(line, spaces(), *x) for x in kept]

    @staticmethod
    def _row(line: bytes, spaces: np.ndarray, a: int, b: int, errors: int, label: str) -> dict:
        text = line[a:b].strip()
        a = line.index(text, a)
        return {"label": label, "first_word": int(np.searchsorted(spaces, a)) - 1, "n_words": text.count(b" ") + 1, "errors": errors, "text": text.decode(errors="replace")}


def _named(line: bytes, a: int, b: int, names: list[bytes]) -> bool:
    """Whether the whole words of a match have all ``names`` in order."""
    words = iter(line[line.rfind(b" ", 0, a + 1) + 1 : max(b, line.find(b" ", b))].split())
    return all(name in words for name in names)


def license_notices(docs: DataFrame, search: NoticeSearch | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and notices of every row of ``docs``: (doc_id, n_words, phrases, notices).

    Words are runs of digits, letters and non-ASCII characters, with A-Z as
    a-z, and places count words from 0. ``phrases`` are all word-for-word
    places; ``notices`` have the words matched and their number of errors, and
    don't overlap. Null and empty texts have no words and no license. Repeated
    rows give repeated results; other columns aren't read.
    """
    search = search or NoticeSearch()
    kind = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))), ("notices", pa.list_(_MATCH))])

    def scan(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        return pa.array([search.find(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:], strict=False)], kind)

    found = F.arrow_udf(scan, _RESULT)
    return docs.select(F.col(id_col).alias("doc_id"), found(text_col).alias("found")).select("doc_id", "found.*")
