"""License scans by conditional compression.

The surroundings of words that mention licensing are compressed with every known
notice in turn as a raw zstandard dictionary. The more of a notice a stretch of text
holds, the more bytes its dictionary saves. The notices are ranked by that, and those
that save enough are compared with the text word by word, across line breaks: nearly
all words must occur in order, and every number, such as a version, must be the same.
Several notices can fit the same words; those with the fewest differences come first,
and among equals those that save the most. A notice that adds no word to better ones
in its place is not reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.license_notices import all_notices

#: Notices by SPDX identifier, in the wordings that people use.
NOTICES = all_notices()
CUES = (
    r"(?i)licen[sc]e|permission\W+(?:is|to\W+use)\b|redistribut|creative\W*commons|public\W+domain|\bCC[\s0-]"
    r"|prior\W+written\W+permission"
)
#: Share of a notice's words that a text must hold in order, other words that may
#: stand between them, such as the name of a second license, and characters around
#: a cue that are looked at, at least.
WORDING = 0.9
BETWEEN = 12
REACH = 400
#: Words that are compressed at a time, and the share of the bytes that a notice saves
#: on its own wording from which on it is compared.
PIECE_WORDS = 50
WORTH = 0.3
#: Plain matching without entropy coding, whose sizes would vary by more bytes than a
#: short notice saves.
MATCHING = {"strategy": zstandard.STRATEGY_FAST, "window_log": 17, "hash_log": 14, "min_match": 5, "target_length": 1}
FOUND_TYPE = "array<struct<license: string, line: int, saved: double, differences: int>>"
WORD = re.compile(r"[^\W_]+")


@dataclass
class Notice:
    license_id: str
    #: Each word with the numbers that follow it, which must follow it in a text too.
    units: list[list[str]]
    size: int
    compressor: zstandard.ZstdCompressor
    #: Bytes that the notice saves on its own wording.
    gain: int

    @property
    def may_miss(self) -> int:
        return int(self.size * (1 - WORDING) + 1e-9)


@dataclass
class Match:
    notice: Notice
    #: Places of the notice's words among those of the text.
    held: list[int]
    saved: float

    @property
    def differences(self) -> int:
        return self.notice.size + self.held[-1] - self.held[0] + 1 - 2 * len(self.held)


def align(notice: Notice, words: list[str], start: int) -> list[int] | None:
    """Places of the notice's words from ``start`` on, as many as possible, or
    None if too few are there."""
    units, end = notice.units, min(len(words), start + notice.size + BETWEEN)
    width = end - start + 1
    most = [[0] * width for _ in range(len(units) + 1)]
    fits = [[words[at : at + len(unit)] == unit and at + len(unit) <= end for at in range(start, end)] for unit in units]
    for u in range(len(units) - 1, -1, -1):
        size = len(units[u])
        for at in range(width - 2, -1, -1):
            most[u][at] = max(most[u + 1][at], most[u][at + 1], size + most[u + 1][at + size] if fits[u][at] else 0)
    if most[0][0] < notice.size - notice.may_miss:
        return None
    held, u, at = [], 0, 0
    while most[u][at]:
        size = len(units[u])
        if fits[u][at] and most[u][at] == size + most[u + 1][at + size]:
            held += range(start + at, start + at + size)
            u, at = u + 1, at + size
        elif most[u][at] == most[u][at + 1]:
            at += 1
        elif size > 1:
            return None
        else:
            u += 1
    return held if all(len(unit) == 1 for unit in units[u:]) else None


class NoticeIndex:
    def __init__(self, notices: dict[str, tuple[str, ...]]):
        self.cue = re.compile(CUES)
        matching = zstandard.ZstdCompressionParameters(**MATCHING)
        self.alone = zstandard.ZstdCompressor(compression_params=matching)
        self.notices = []
        for license_id, wordings in notices.items():
            for wording in wordings:
                words = WORD.findall(wording.lower())
                data = " ".join(words).encode()
                known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                units = []
                for word in words:
                    units[-1].append(word) if units and word.isdigit() else units.append([word])
                compressor = zstandard.ZstdCompressor(compression_params=matching, dict_data=known)
                gain = len(self.alone.compress(data)) - len(compressor.compress(data))
                self.notices.append(Notice(license_id, units, len(words), compressor, gain))
        self.reach = max([REACH, *(2 * len(wording) for wordings in notices.values() for wording in wordings)])
        self.longest = max((notice.size for notice in self.notices), default=0) + BETWEEN

    def blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Start and end of the surroundings of cues; those that overlap are one."""
        start = end = None
        for cue in self.cue.finditer(text):
            if end is not None and cue.start() - self.reach > end:
                yield start, end
                start = None
            start = max(0, cue.start() - self.reach) if start is None else start
            end = cue.end() + self.reach
        if end is not None:
            yield start, min(end, len(text))

    def ranked(self, words: list[str]) -> list[tuple[float, Notice]]:
        """Notices that save enough bytes of these words, by the share they save."""
        data = " ".join(words).encode()
        size = len(self.alone.compress(data))
        saved = [(size - len(notice.compressor.compress(data)), notice) for notice in self.notices]
        worth = [(bytes_saved / size, notice) for bytes_saved, notice in saved if bytes_saved >= WORTH * notice.gain]
        return sorted(worth, key=lambda one: -one[0])

    def matches(self, words: list[str]) -> Iterator[Match]:
        """Every place where a notice fits, also those that overlap. Pieces overlap
        too, so that each place lies wholly in one."""
        for offset in range(0, len(words), PIECE_WORDS):
            piece = words[offset : offset + PIECE_WORDS + self.longest]
            places: dict[str, list[int]] = {}
            for at, word in enumerate(piece):
                places.setdefault(word, []).append(at)
            for saved, notice in self.ranked(piece):
                there = sum(len(unit) for unit in notice.units if all(word in places for word in unit))
                if there < notice.size - notice.may_miss:
                    continue
                first = {unit[0] for unit in notice.units[: notice.may_miss + 1]}
                for start in (at for word in first for at in places.get(word, ()) if at < PIECE_WORDS):
                    held = align(notice, piece, start)
                    if held and held[0] == start:
                        yield Match(notice, [offset + at for at in held], saved)

    def find(self, text: str | None) -> list[dict]:
        found = []
        for start, end in self.blocks(text or ""):
            spans = list(WORD.finditer(text, start, end))
            words = [span[0].lower() for span in spans]
            matches = list(self.matches(words))
            explained: set[int] = set()
            covered: dict[str, set[int]] = {}
            for match in sorted(matches, key=lambda match: (match.differences, -match.saved)):
                span = range(match.held[0], match.held[-1] + 1)
                own = covered.setdefault(match.notice.license_id, set())
                known = {words[at] for at in span if at in explained}
                if known.issuperset(words[at] for at in match.held) or not own.isdisjoint(span):
                    continue
                explained.update(match.held)
                own.update(span)
                line = text.count("\n", 0, spans[match.held[0]].start())
                found.append(
                    {"license": match.notice.license_id, "line": line, "saved": match.saved, "differences": match.differences}
                )
        return sorted(found, key=lambda one: (one["line"], one["license"]))


def find_licenses(documents: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """Add ``notices``, one entry per known notice in the text, with the line (from
    0) it begins in, the share of its surroundings' compressed bytes that it saves and
    the number of words that differ,
    and ``licenses``, their distinct SPDX identifiers in order.

    A text that is null, empty or without a notice has none of either.
    """

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = NoticeIndex(notices)
        for texts in batches:
            yield texts.map(index.find, na_action=None)

    found = F.pandas_udf(find, FOUND_TYPE).asNondeterministic()
    return (
        documents.drop("notices", "licenses")
        .withColumn("notices", found(F.when(F.col("text").rlike(CUES), F.col("text"))))
        .withColumn("licenses", F.array_sort(F.array_distinct("notices.license")))
    )
