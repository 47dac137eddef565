"""Detect licence texts and notices in documents.

Matching ignores case, whitespace and punctuation. Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD
2003) keeps the minimum hash in each sliding window of k-grams, so a template and a text that share
17 consecutive bytes are guaranteed to share a fingerprint. An inverted index of template
fingerprints gives candidate templates and positions, which are verified by banded word alignment.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import astuple
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortwatch.errors import SizeLimitError
from cohortwatch.llm.frames import BatchFunction, sanitise_text, with_batch_columns
from cohortwatch.llm.license_templates import LicenseTemplate, standard_templates

MIN_COVERAGE = 0.7
BAND_WORDS = 16
MAX_TEMPLATE_CHARS = 16 << 20

_GRAM_BYTES, _WINDOW_GRAMS = 12, 6
GUARANTEED_MATCH_BYTES = _GRAM_BYTES + _WINDOW_GRAMS - 1

_BYTES_AT_ONCE = 1 << 16
_FILTER_SIZE = 1 << 20
_MATCH_SCORE, _EDIT_COST = 2, 1

# Word characters are ASCII letters and digits, plus all non-ASCII characters outside two blocks of
# punctuation and spaces. The first pattern tokenises text; the others strip separators from UTF-8.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\u00c0-\u1fff\u2080-\U0010ffff]+")
_MULTIBYTE_SEPARATOR_PATTERN = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]")
_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_MATCHES_SCHEMA = """
    license_matches array<struct<
        license_id: string, kind: string, coverage: double, start: int, end: int
    >>
"""


class Alignment(NamedTuple):
    """A local alignment with its score, matched word count and word range in the text."""

    score: int
    matched: int
    first: int
    end: int


class LicenseMatch(NamedTuple):
    """A detected licence with the fraction of template words matched and its character range."""

    license_id: str
    kind: str
    coverage: float
    start: int
    end: int


def normalise_text(text: bytes) -> bytes:
    """Remove all word separators from UTF-8 text and lowercase its ASCII letters."""
    if b"\xc2" in text or b"\xe2" in text:
        text = _MULTIBYTE_SEPARATOR_PATTERN.sub(b"", text)
    return text.translate(None, _ASCII_SEPARATORS).lower()


def _words(text: str) -> list[bytes]:
    return [word.encode().lower() for word in _WORD_PATTERN.findall(text)]


def _offsets_to_word_indices(words: list[bytes], offsets: np.ndarray) -> np.ndarray:
    """Map byte offsets in the normalised text to word indices."""
    return np.searchsorted(
        np.cumsum([len(word) for word in words]), offsets, side="right"
    )


def winnow(
    normalised: bytes, hash_filter: np.ndarray | None = None
) -> Iterator[tuple[int, int]]:
    """Yield each fingerprint's offset and hash.

    If given, ``hash_filter`` is a boolean mask, indexed by a hash's low bits, of those to keep.
    """
    for start in range(0, len(normalised) - GUARANTEED_MATCH_BYTES + 1, _BYTES_AT_ONCE):
        block = normalised[start : start + _BYTES_AT_ONCE + GUARANTEED_MATCH_BYTES - 1]
        four_grams = np.ndarray(len(block) - 3, "<u4", block, strides=1).copy()
        hashes = np.zeros(len(block) - _GRAM_BYTES + 1, np.uint32)
        for shift in range(0, _GRAM_BYTES, 4):
            hashes ^= four_grams[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
            hashes ^= hashes >> 15

        min_hashes = hashes[_WINDOW_GRAMS - 1 :].copy()
        for shift in range(_WINDOW_GRAMS - 1):
            np.minimum(
                min_hashes, hashes[shift : shift + len(min_hashes)], out=min_hashes
            )
        if hash_filter is None:
            window_starts = np.arange(len(min_hashes))
        else:
            window_starts = np.flatnonzero(
                hash_filter.take(min_hashes & (len(hash_filter) - 1))
            )
        min_offsets = hashes[window_starts[:, None] + np.arange(_WINDOW_GRAMS)].argmin(
            axis=1
        )
        offsets = np.unique(window_starts + min_offsets)
        yield from zip(
            (start + offsets).tolist(), hashes[offsets].tolist(), strict=True
        )


def align(
    template: Sequence[bytes], words: Sequence[bytes], low: int, high: int
) -> Alignment:
    """Return the best Smith-Waterman alignment with low <= text index - template index <= high."""
    # Fast path: most licences are quoted verbatim, and an exact match has the maximum score.
    for first in range(max(low, 0), high + 1):
        if words[first : (end := first + len(template))] == template:
            return Alignment(_MATCH_SCORE * len(template), len(template), first, end)

    best = Alignment(0, 0, 0, 0)
    empty_cell = (0, 0, 0)
    # Per diagonal: (score, matched, first) of the best alignment that ends in the latest row.
    cells = [empty_cell] * (high - low + 3)
    for row, template_word in enumerate(template):
        for column in range(max(row + low, 0), min(row + high + 1, len(words))):
            idx = column - row - low + 1
            if words[column] == template_word:
                score, matched, first = cells[idx]
                cells[idx] = (
                    score + _MATCH_SCORE,
                    matched + 1,
                    first if score else column,
                )
                if score + _MATCH_SCORE > best.score:
                    best = Alignment(*cells[idx], column + 1)
            else:
                score, matched, first = max(cells[idx - 1], cells[idx], cells[idx + 1])
                cells[idx] = (
                    (score - _EDIT_COST, matched, first)
                    if score > _EDIT_COST
                    else empty_cell
                )
    return best


class TemplateIndex:
    """An inverted index from fingerprints to the templates and word positions where they occur."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, band: int
    ):
        self._templates = templates
        self._min_coverage = min_coverage
        self._band = band
        self._words = [_words(template.text) for template in templates]
        self._counts = [Counter(words) for words in self._words]
        self._keys = [_words(template.key) for template in templates]
        self._postings: dict[int, dict[int, list[int]]] = defaultdict(dict)
        for number, words in enumerate(self._words):
            offsets, hashes = zip(*winnow(b"".join(words)), strict=True)
            for fingerprint, pos in zip(
                hashes, _offsets_to_word_indices(words, offsets).tolist(), strict=True
            ):
                self._postings[fingerprint].setdefault(number, []).append(pos)
        self._wanted = np.zeros(_FILTER_SIZE, bool)
        self._wanted[[fingerprint % _FILTER_SIZE for fingerprint in self._postings]] = (
            True
        )

    def scan(self, texts: list[bytes]) -> list[list[LicenseMatch]]:
        """Return the matches in each UTF-8 text.

        A single pre-filter pass over the concatenated batch rules out most texts.
        """
        normalised = [normalise_text(text) for text in texts]
        starts = np.cumsum([0, *map(len, normalised)])
        fingerprints = winnow(b"".join(normalised), self._wanted)
        offsets = [
            offset
            for offset, fingerprint in fingerprints
            if fingerprint in self._postings
        ]
        candidate_indices = set(
            (starts.searchsorted(offsets, side="right") - 1).tolist()
        )
        return [
            (
                self._matches(text.decode(), normalised[idx])
                if idx in candidate_indices
                else []
            )
            for idx, text in enumerate(texts)
        ]

    def _matches(self, text: str, normalised: bytes) -> list[LicenseMatch]:
        """Return the best non-overlapping matches, sorted by position in the text."""
        words, alignments = _words(text), []
        for number, diagonals in self._candidates(words, normalised).items():
            alignments += [
                (alignment, number)
                for alignment in self._verify(number, words, diagonals)
            ]
        if not alignments:
            return []

        spans = np.fromiter(
            (word.span() for word in _WORD_PATTERN.finditer(text)), np.dtype((int, 2))
        )
        is_covered = np.zeros(len(words), bool)
        matches = []
        alignments.sort(
            key=lambda pair: (
                -pair[0].score,
                len(self._words[pair[1]]),
                pair[1],
                pair[0],
            )
        )
        for (_, matched, first, end), number in alignments:
            if not is_covered[first:end].any():
                is_covered[first:end] = True
                template = self._templates[number]
                coverage = matched / len(self._words[number])
                span = int(spans[first, 0]), int(spans[end - 1, 1])
                matches.append(
                    LicenseMatch(template.license_id, template.kind, coverage, *span)
                )
        return sorted(matches, key=lambda match: match.start)

    def _candidates(self, words: list[bytes], normalised: bytes) -> dict[int, set[int]]:
        """Return candidate start word indices for each template whose key phrase is in the text."""
        hits = [
            hit for hit in winnow(normalised, self._wanted) if hit[1] in self._postings
        ]
        text_positions = _offsets_to_word_indices(
            words, [offset for offset, _ in hits]
        ).tolist()
        diagonals = defaultdict(set)
        for (_, fingerprint), text_pos in zip(hits, text_positions, strict=True):
            for number, template_positions in self._postings[fingerprint].items():
                diagonals[number].update(
                    text_pos - template_pos for template_pos in template_positions
                )
        return {
            n: starts
            for n, starts in diagonals.items()
            if b"".join(self._keys[n]) in normalised
        }

    def _verify(
        self, number: int, words: list[bytes], diagonals: set[int]
    ) -> Iterator[Alignment]:
        """Yield a template's alignments near the diagonals that pass the coverage and key checks."""
        template = self._words[number]
        # Two copies of the template are at least its length apart, so one band never contains both.
        max_spread = len(template) // 3
        margin = min(self._band, max_spread)
        bands: list[list[int]] = []
        for diagonal in sorted(diagonals):
            if bands and diagonal - bands[-1][0] <= max_spread:
                bands[-1][1] = diagonal
            else:
                bands.append([diagonal, diagonal])

        for low, high in bands:
            region = words[max(low - margin, 0) : high + margin + len(template)]
            # The bag-of-words overlap is an upper bound on the number of words an alignment matches.
            if self._suffices(
                number, (self._counts[number] & Counter(region)).total(), region
            ):
                alignment = align(template, words, low - margin, high + margin)
                if self._suffices(
                    number, alignment.matched, words[alignment.first : alignment.end]
                ):
                    yield alignment

    def _suffices(self, number: int, matched: int, words: list[bytes]) -> bool:
        key = b" ".join([b"", *self._keys[number], b""])
        meets_coverage = matched / len(self._words[number]) >= self._min_coverage
        return meets_coverage and key in b" ".join([b"", *words, b""])


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    text_column: str = "text",
    min_coverage: float = MIN_COVERAGE,
    band_words: int = BAND_WORDS,
) -> DataFrame:
    """Add ``license_matches``, listing every licence detected in the full text, sorted by position.

    Each match has license_id, kind, ``coverage`` (the fraction of template words matched in order)
    and a zero-based character range from ``start`` to ``end`` (exclusive). Among overlapping matches
    the highest-scoring is kept, with ties going to the shorter template, then the first listed.
    Null and empty texts have no matches. All rows are preserved, including duplicates, an existing
    ``license_matches`` column is replaced, and there is no shuffle.
    """
    templates = standard_templates() if templates is None else templates
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise SizeLimitError(
            f"the templates hold more than {MAX_TEMPLATE_CHARS} characters"
        )
    for template in templates:
        if len(normalise_text(template.text.encode())) < GUARANTEED_MATCH_BYTES:
            raise ValueError(
                f"{template.text!r} is too short to be sure of a fingerprint"
            )
    broadcast_templates = documents.sparkSession.sparkContext.broadcast(
        list(map(astuple, templates))
    )

    def make_scanner() -> BatchFunction:
        local_templates = [
            LicenseTemplate(*fields) for fields in broadcast_templates.value
        ]
        index = TemplateIndex(local_templates, min_coverage, band_words)
        return lambda texts: (index.scan(texts.to_pylist()),)

    return with_batch_columns(
        documents,
        sanitise_text(text_column).cast("binary"),
        _MATCHES_SCHEMA,
        make_scanner,
    )
