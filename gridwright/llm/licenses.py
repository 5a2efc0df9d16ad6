"""Detect license notices and SPDX tags in a single pass with an Aho-Corasick automaton.

ASCII letters are lowercased. A word is a run of digits, letters and non-ASCII characters, and a phrase matches
wherever its words appear consecutively, regardless of separators. The scan requires no shuffle.
"""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gridwright.llm.batches import iter_bytes
from gridwright.llm.license_expressions import (
    RESTRICTION_SCORES,
    LicenseTerms,
    evaluate,
)

# Common notice phrases mapped to their license families.
NOTICES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "free documentation license": "gfdl",
    "eclipse public license": "epl",
    "mozilla public license": "mpl",
    "cc0": "public-domain",
    "released into the public domain": "public-domain",
}
SPDX_TAG = "spdx license identifier"

FINDINGS_SCHEMA = """n_words bigint,
    notices array<struct<word:bigint, n_words:bigint, phrase:string, label:string>>,
    tags array<struct<word:bigint, expression:string, valid:boolean, labels:array<string>, restriction:double>>,
    labels array<string>, score double"""

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else 0x20 for byte in range(256)
).lower()
_EXPRESSION = re.compile(rb"[ \t\"':=]*([0-9A-Za-z.+:() \t-]*)")


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Return doc_id and the ``license_findings`` fields for each row of ``docs`` (``doc_id``, ``text``).

    Null IDs and duplicate rows are preserved, other columns are ignored, and empty input produces no rows.
    """
    return docs.select(
        "doc_id", license_findings("text", notices).alias("found")
    ).select("doc_id", "found.*")


def license_findings(
    text: Column | str, notices: Mapping[str, str] = NOTICES
) -> Column:
    """Return a struct of license findings for the full text. Null is treated as empty; word offsets are zero-based.

    ``notices`` lists every phrase match, including those nested in a longer match. ``tags`` lists every SPDX tag
    with the expression on the rest of its line; malformed expressions are labeled ``unknown``. ``labels`` holds the
    sorted distinct labels from both. ``score`` is the highest restriction score, or 0 if there are no findings.
    Nested matches do not affect the score, and labels missing from ``RESTRICTION_SCORES`` are scored as ``unknown``.
    """
    schema = StructType.fromDDL(FINDINGS_SCHEMA)
    phrases = dict(notices)
    arrow_type = to_arrow_type(schema)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(phrases)
        for batch in batches:
            yield pa.array(
                [scanner.scan(value) for value in iter_bytes(batch)], arrow_type
            )

    return arrow_udf(scan, schema)(text)


class LicenseScanner:
    """Aho-Corasick phrase matcher over words separated by single spaces, treating each byte as one character."""

    def __init__(self, notices: Mapping[str, str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, SPDX_TAG: None}.items():
            normalized, n_words = _normalize_words(phrase.encode())
            if not n_words:
                raise ValueError(f"the phrase {phrase!r} has no word")
            self._automaton.add_word(normalized, (n_words, phrase, label))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        normalized, n_words = _normalize_words(text)
        notices = []
        tag_word_offsets = []
        word_offset = 0
        char_offset = 0
        for end, (length, phrase, label) in self._automaton.iter(normalized):
            word_offset = word_offset + normalized.count(" ", char_offset, end)
            char_offset = end
            if label is None:
                tag_word_offsets.append(word_offset - length)
            else:
                notices.append((word_offset - length, length, phrase, label))
        notices.sort(key=lambda notice: (notice[0], -notice[1]))
        tags = (
            list(_parse_spdx_tags(text, tag_word_offsets)) if tag_word_offsets else []
        )
        labels, score, max_end = set(), 0.0, 0
        for start, length, _, label in notices:
            labels.add(label)
            if start + length > max_end:
                score = max(
                    score, RESTRICTION_SCORES.get(label, RESTRICTION_SCORES["unknown"])
                )
                max_end = start + length
        for *_, tag_labels, restriction in tags:
            labels.update(tag_labels)
            score = max(score, restriction)
        return n_words, notices, tags, sorted(labels), score


def _normalize_words(text: bytes) -> tuple[str, int]:
    words = text.translate(_NORMALIZATION_TABLE).split()
    return f" {b' '.join(words).decode('latin-1')} ", len(words)


def _parse_spdx_tags(text: bytes, tag_word_offsets: list[int]) -> Iterator[tuple]:
    """Parse and evaluate the expression after each SPDX tag, reading no further than the next tag."""
    word_spans = [word.span() for word in _WORD.finditer(text)]
    limits = [
        *(word_spans[word_offset][0] for word_offset in tag_word_offsets[1:]),
        len(text),
    ]
    for word_offset, limit in zip(tag_word_offsets, limits):
        _, tag_end = word_spans[word_offset + SPDX_TAG.count(" ")]
        expression = _EXPRESSION.match(text, tag_end, limit)[1].decode().rstrip(" \t.-")
        try:
            terms, is_valid = evaluate(expression), True
        except ValueError:
            terms, is_valid = (
                LicenseTerms(frozenset(["unknown"]), RESTRICTION_SCORES["unknown"]),
                False,
            )
        yield word_offset, expression, is_valid, sorted(terms.labels), terms.restriction
