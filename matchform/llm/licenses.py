"""Detect license notices using MinHash LSH over sliding windows, verifying candidates by exact containment.

Templates of similar size share a window width, chosen so that any span up to 25% longer than a template fits in one
window. This gives a lower bound on the Jaccard similarity between a template and a window that meets the containment
threshold. The number of bands is derived from that bound and the allowed false-negative probability. The corpus is not
shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from matchform.functions.hashing import splitmix64
from matchform.llm import spdx
from matchform.llm.arrays import ranges, with_arrow_columns
from matchform.llm.columns import repartition_if_small, text_or_empty
from matchform.llm.license_templates import standard_templates
from matchform.llm.shipping import broadcast_with_code
from matchform.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    window_hashes,
    word_hashes,
)

MAX_TEMPLATE_CHARACTERS = 8 << 20
MATCHES_TYPE = "array<struct<license:string,containment:double,start:int,end:int>>"
_SIGNATURE_CELLS = 1 << 20


class _Template(NamedTuple):
    license: str
    shingles: frozenset[tuple[bytes, ...]]
    hashes: np.ndarray


class _Match(NamedTuple):
    license: str
    containment: float
    start: int
    end: int
    n_shingles: int


def min_lsh_bands(similarity: float, band_rows: int, miss_probability: float) -> int:
    """Return the minimum band count whose false-negative rate at this Jaccard similarity is within the given limit."""
    collision_prob = similarity**band_rows
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))
    )


def _build_shingles(words: Sequence[bytes], length: int) -> list[tuple[bytes, ...]]:
    return list(zip(*(words[offset:] for offset in range(length))))


class _BandIndex:
    """LSH band index for templates with up to ``size`` shingles of ``length`` words each."""

    def __init__(
        self,
        templates: list[_Template],
        length: int,
        size: int,
        containment: float,
        band_rows: int,
        miss_prob: float,
    ):
        self.templates = templates
        self.length = length
        self._band_rows = band_rows
        self.stride = max(size // 2, 1)
        self.width = size + size // 4 + self.stride - 1
        min_shingles = min(len(template.shingles) for template in templates)
        min_overlap = self._least_shared = max(containment * min_shingles, 1)
        n_bands = min_lsh_bands(
            min_overlap / (self.width + min_shingles - min_overlap),
            band_rows,
            miss_prob,
        )
        self._multipliers = (
            splitmix64(np.arange(1, n_bands * band_rows + 1, dtype=np.uint64)) | 1
        )
        self.hashes = np.unique(
            np.concatenate([template.hashes for template in templates])
        )
        keys = np.concatenate(
            [self._band_keys(template.hashes[None]).ravel() for template in templates]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._key_templates = order // n_bands

    def _band_keys(self, shingle_hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of each row of shingle hashes and return one key per band."""
        signatures = np.full(
            (len(shingle_hashes), len(self._multipliers)), np.iinfo(np.uint64).max
        )
        for column in shingle_hashes.T:
            np.minimum(signatures, column[:, None] * self._multipliers, out=signatures)
        return signatures.reshape(len(shingle_hashes), -1, self._band_rows).sum(axis=2)

    def retrieve(
        self, hashes: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> Iterator[tuple[int, _Template]]:
        """Yield candidate ``(window index, template)`` pairs that share a band key.

        ``first`` and ``last`` hold the positions of each window's first and last shingle.
        """
        batch_size = _SIGNATURE_CELLS // (self.width + len(self._multipliers)) + 1
        for i in range(0, len(first), batch_size):
            positions = np.minimum(
                first[i : i + batch_size, None] + np.arange(self.width),
                last[i : i + batch_size, None],
            )
            keys = self._band_keys(hashes[positions])
            low, high = (
                np.searchsorted(self._keys, keys.ravel(), side)
                for side in ("left", "right")
            )
            window_idx = i + np.repeat(
                np.arange(keys.size) // keys.shape[1], high - low
            )
            for pair in np.unique(
                window_idx << 32 | self._key_templates[ranges(low, high - low)]
            ).tolist():
                yield pair >> 32, self.templates[pair & 0xFFFFFFFF]

    def windows_around(
        self, positions: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, first shingle and last shingle of each window covering enough ``positions`` to match."""
        row = np.searchsorted(bounds, positions, "right") - 1
        in_bounds = positions + self.length <= bounds[row + 1]
        row, offset = row[in_bounds], (positions - bounds[row])[in_bounds]
        first_window = np.maximum((offset - self.width) // self.stride + 1, 0)
        n_windows = offset // self.stride + 1 - first_window
        first = np.unique(
            np.repeat(bounds[row], n_windows)
            + self.stride * ranges(first_window, n_windows)
        )
        row = np.searchsorted(bounds, first, "right") - 1
        last = np.minimum(first + self.width - 1, bounds[row + 1] - self.length)
        is_candidate = positions.searchsorted(last, "right") - positions.searchsorted(
            first
        ) >= int(self._least_shared)
        return row[is_candidate], first[is_candidate], last[is_candidate]


class LicenseIndex:
    """Index that matches a template when a window contains at least ``min_containment`` of its shingles.

    ``templates`` are ``(license_id, text)`` pairs. A template with fewer than ``shingle_words`` words is a single
    shingle. A qualifying window is missed with probability at most ``miss_probability``, and matches below the
    threshold are never reported. The SPDX tag is always included as a template and expands to every license in the
    expression that follows it.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] | None = None,
        shingle_words: int = 5,
        min_containment: float = 0.8,
        band_rows: int = 2,
        miss_probability: float = 1e-6,
    ):
        templates = [
            *(standard_templates() if templates is None else templates),
            (spdx.TAG, spdx.TAG),
        ]
        self._spellings = {
            license_id.lower(): license_id for license_id, _ in templates
        }
        if sum(len(text or "") for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                "too much template text to broadcast; scan for the templates in several groups"
            )
        words = Words(
            pa.array([text for _, text in templates], pa.string()),
            ASCII_NON_ALPHANUMERIC,
        )
        indices, vocabulary = words.encode(fold_case=True)
        hashes = word_hashes(vocabulary)[indices]
        tokens = vocabulary.to_numpy(zero_copy_only=False)[indices]
        by_size = defaultdict(list)
        for (license_id, _), start, end in zip(
            templates, words.bounds.tolist(), words.bounds[1:].tolist()
        ):
            if length := min(shingle_words, end - start):
                shingles = _build_shingles(tokens[start:end], length)
                template = _Template(
                    license_id,
                    frozenset(shingles),
                    window_hashes(hashes[start:end], length),
                )
                by_size[length, 1 << (len(shingles) - 1).bit_length()].append(template)
        self._min_containment = min_containment
        self._classes = defaultdict(list)
        for (length, size), group in by_size.items():
            self._classes[length].append(
                _BandIndex(
                    group, length, size, min_containment, band_rows, miss_probability
                )
            )

    def find(self, texts: pa.Array) -> list[list[tuple[str, float, int, int]]]:
        """Return each text's matches in order as ``(license, containment, start, end)``, with offsets in words."""
        row_matches = defaultdict(set)
        words = Words(texts, ASCII_NON_ALPHANUMERIC)
        for row, match in self._matches(words):
            row_matches[row].update(
                self._tagged(words, row, match)
                if match.license == spdx.TAG
                else [match]
            )
        return [
            _resolve_overlaps(row_matches[row]) if row in row_matches else []
            for row in range(len(texts))
        ]

    def _tagged(self, words: Words, row: int, tag: _Match) -> Iterator[_Match]:
        """Yield a match for each identifier after an SPDX tag, ranked above any template match within its span."""
        for name, *offsets in spdx.parse_operands(*words.text_after(row, tag.end)):
            start, end = (words.words_before(row, offset) for offset in offsets)
            yield _Match(
                self._spellings.get(name.lower(), name),
                1.0,
                start,
                end,
                end - start + 1,
            )

    def _matches(self, words: Words) -> Iterator[tuple[int, _Match]]:
        indices, vocabulary = words.encode(fold_case=True)
        hashes = word_hashes(vocabulary)[indices]
        terms = vocabulary.to_numpy(zero_copy_only=False)
        for length, band_indexes in self._classes.items():
            shingle_hashes = window_hashes(hashes, length)
            # Windows with too few template shingles cannot match, so skip computing their signatures.
            template_hashes = pa.array(
                np.concatenate([band_index.hashes for band_index in band_indexes])
            )
            hits = (
                pc.indices_nonzero(pc.is_in(shingle_hashes, template_hashes))
                .to_numpy()
                .astype(np.int64)
            )
            for band_index in band_indexes:
                index_hits = hits[np.isin(shingle_hashes[hits], band_index.hashes)]
                row, first, last = band_index.windows_around(index_hits, words.bounds)
                for i, template in band_index.retrieve(shingle_hashes, first, last):
                    window = _build_shingles(
                        terms[indices[first[i] : last[i] + length]].tolist(), length
                    )
                    overlap = template.shingles.intersection(window)
                    containment = len(overlap) / len(template.shingles)
                    if overlap and containment >= self._min_containment:
                        offset = int(first[i] - words.bounds[row[i]])
                        positions = [
                            pos
                            for pos, shingle in enumerate(window, offset)
                            if shingle in overlap
                        ]
                        for start, end in (
                            zip(positions, positions)
                            if len(overlap) == 1
                            else [(positions[0], positions[-1])]
                        ):
                            yield row[i], _Match(
                                template.license,
                                containment,
                                start,
                                end + length,
                                len(overlap),
                            )


def _resolve_overlaps(matches: set[_Match]) -> list[tuple[str, float, int, int]]:
    """Select non-overlapping matches, preferring more shared shingles and then higher containment."""
    covered, selected = set(), []
    for match in sorted(
        matches, key=lambda m: (-m.n_shingles, -m.containment, m.end - m.start, m)
    ):
        if covered.isdisjoint(range(match.start, match.end)):
            covered.update(range(match.start, match.end))
            selected.append(match)
    return [match[:4] for match in sorted(selected, key=lambda m: m.start)]


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Scan each row's full text and return its ``doc_id``, ``matches``, and sorted, distinct ``licenses``.

    Text is split on non-alphanumeric ASCII characters and matched ignoring ASCII case, so comment markers and line
    breaks do not matter. Null or empty text has no matches. Rows are scanned independently, so ids may be null or
    duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    index_bc = broadcast_with_code(docs.sparkSession, index or LicenseIndex())
    texts = repartition_if_small(docs.select("doc_id", text_or_empty().alias("text")))
    schema = f"matches {MATCHES_TYPE}"
    scanned = with_arrow_columns(
        texts,
        "text",
        lambda chunk: [index_bc.value.find(chunk["text"])],
        schema,
        drop=["text"],
    )
    return scanned.withColumn("licenses", sort_array(array_distinct("matches.license")))
