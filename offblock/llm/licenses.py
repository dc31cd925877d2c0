"""Detect short license notices in text, including misspelled or garbled ones.

A notice that allows k edits is split into k + 1 seeds, so every match contains at least one seed unchanged.
An exact search finds the seeds in a single pass over the text. Fuzzy matching then runs only on a small window
around each seed hit to determine the edit count and span.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from offblock.llm.batches import add_text_columns, arrow_to_numpy
from offblock.llm.words import ALPHANUMERIC, Words

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD_PATTERN = regex.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

_MATCH_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("phrase", pa.string()),
        ("edits", pa.int32()),
        ("similarity", pa.float64()),
        ("word", pa.int64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)
_OUTPUT_FIELDS = pa.struct(
    [("n_words", pa.int64()), ("notices", pa.list_(_MATCH_TYPE))]
)


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase of lower-case words with single spaces, and the license that it names."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if " ".join(
            _WORD_PATTERN.findall(self.phrase)
        ) != self.phrase or not 0 <= 3 * self.max_edits < len(self.phrase):
            raise ValueError(
                f"{self.phrase!r} must be lower-case words, over three times as long as its edits"
            )


# Common license phrases. Shorter phrases allow fewer edits, to avoid false positives in ordinary prose.
LICENSE_NOTICES = (
    LicenseNotice("mit", "under the mit license", 2),
    LicenseNotice("mit", "spdx license identifier mit", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 3),
    LicenseNotice("apache-2", "apache license version 2", 2),
    LicenseNotice("apache-2", "spdx license identifier apache 2", 2),
    LicenseNotice("bsd", "under the bsd license", 2),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 3),
    LicenseNotice("isc", "under the isc license", 2),
    LicenseNotice("mpl", "under the mpl license", 2),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("gpl", "under the gpl license", 2),
    LicenseNotice("gpl", "gnu general public license", 2),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("cc0", "cc0 1 0"),
    LicenseNotice("cc-by", "cc by 4 0"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 3),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 1),
)


class _NoticeMatch(NamedTuple):
    """A match in the normalized text. The span includes the leading and trailing space."""

    start: int
    end: int
    edits: int
    notice: int


def scan_licenses(
    documents: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Add ``n_words`` and the list of ``notices`` found in each text, overwriting existing columns with those names.

    Matching ignores ASCII case and punctuation. Each match has its ``label`` and ``phrase``, the number of character
    ``edits`` and the resulting ``similarity``, the zero-based index of its first ``word``, and ``start`` and ``end``
    character offsets in the original text. Matches are ordered by position.

    Every exact occurrence is reported. A fuzzy match must preserve the phrase's digits, since they identify a version,
    and is dropped in favor of an overlapping match with fewer edits. Null or empty text has no words and no notices.
    All rows are preserved, including duplicates and rows with a null id.
    """
    matcher = _NoticeMatcher(tuple(notices))
    return add_text_columns(documents, matcher.describe, _OUTPUT_FIELDS, budget=1 << 22)


class _NoticeMatcher:
    def __init__(self, notices: tuple[LicenseNotice, ...]) -> None:
        if not notices:
            raise ValueError("give at least one notice")
        self.notices = notices
        self.patterns = [f" {notice.phrase} " for notice in notices]
        self.matchers = [
            regex.compile(
                f"(?:{regex.escape(pattern)}){{e<={notice.max_edits}}}", regex.BESTMATCH
            )
            for pattern, notice in zip(self.patterns, notices, strict=True)
        ]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for notice_idx, (pattern, notice) in enumerate(
            zip(self.patterns, notices, strict=True)
        ):
            num_seeds = notice.max_edits + 1
            for start, end in itertools.pairwise(
                len(pattern) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seeds.setdefault(pattern[start:end], []).append((notice_idx, end))
        self.seeds = ahocorasick.Automaton()
        for seed, postings in seeds.items():
            self.seeds.add_word(seed, postings)
        self.seeds.make_automaton()
        self.any_seed = "|".join(
            seed.replace(" ", f"(?:^|$|{_SEPARATOR_PATTERN}+)") for seed in seeds
        )

    def describe(self, texts: pa.Array) -> pa.StructArray:
        lowercased = pc.ascii_lower(texts)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            arrow_to_numpy(pc.match_substring_regex(lowercased, self.any_seed))
        ):
            matches[row] = list(self._matches(lowercased[row].as_py()))
        columns = [
            Words.of(lowercased, ALPHANUMERIC).counts,
            pa.array(matches, pa.list_(_MATCH_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, _OUTPUT_FIELDS.names)

    def _matches(self, text: str) -> Iterator[tuple]:
        normalized = f" {' '.join(_WORD_PATTERN.findall(text))} "
        anchors = {
            (last_idx + 1 - end, notice_idx)
            for last_idx, postings in self.seeds.iter(normalized)
            for notice_idx, end in postings
        }
        hits = _resolve_overlaps(
            sorted(
                {
                    hit
                    for anchor in anchors
                    if (hit := self._verify(normalized, *anchor))
                }
            )
        )
        if not hits:
            return
        spans = np.array([word.span() for word in _WORD_PATTERN.finditer(text)])
        word_ends = np.cumsum(spans[:, 1] - spans[:, 0] + 1)
        for hit in hits:
            notice = self.notices[hit.notice]
            first_word, last_word = np.searchsorted(
                word_ends, [hit.start + 1, hit.end - 1]
            )
            similarity = 1 - hit.edits / len(notice.phrase)
            yield notice.label, notice.phrase, hit.edits, similarity, first_word, spans[
                first_word, 0
            ], spans[last_word, 1]

    def _verify(
        self, normalized: str, anchor: int, notice_idx: int
    ) -> _NoticeMatch | None:
        """Return the notice's best match near ``anchor``, the offset where an exact match would start, or None."""
        pattern = self.patterns[notice_idx]
        max_edits = self.notices[notice_idx].max_edits
        if anchor >= 0 and normalized.startswith(pattern, anchor):
            return _NoticeMatch(anchor, anchor + len(pattern), 0, notice_idx)
        match = self.matchers[notice_idx].search(
            normalized, max(anchor - max_edits, 0), anchor + len(pattern) + max_edits
        )
        if match is None or not set(filter(str.isdigit, pattern.split())) <= set(
            regex.findall(r"\d+", match[0])
        ):
            return None
        return _NoticeMatch(*match.span(), sum(match.fuzzy_counts), notice_idx)


def _resolve_overlaps(hits: list[_NoticeMatch]) -> list[_NoticeMatch]:
    """Keep all exact hits and, in each chain of overlaps, the earliest with the fewest edits. ``hits`` must be sorted."""
    resolved: list[_NoticeMatch] = []
    for hit in hits:
        if (
            not resolved
            or hit.start + 1 >= resolved[-1].end - 1
            or hit.edits == resolved[-1].edits == 0
        ):
            resolved.append(hit)
        elif hit.edits < resolved[-1].edits:
            resolved[-1] = hit
    return resolved
