"""Detect credentials in text using regex patterns and a characters-per-token heuristic.

A tokenizer trained on natural text encodes words, even unseen ones, as tokens of several characters, while
random strings split into tokens of one or two. Digests and identifiers are equally random but are not
secrets, so they are masked before this check. Scanning requires no shuffle.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, struct

from tillwatch.llm.documents import document_id, document_text
from tillwatch.llm.tasks import map_column

# Finding kinds, in tie-break order for findings with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

REDACTION = "[REDACTED]"

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"

# Allowlist of identifier formats that look random but are not secret.
_KNOWN_IDENTIFIER = re.compile(
    r"""(?<![A-Za-z0-9]) (?:
        sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,}                           # subresource integrity
      | [0-9a-fA-F]{8} (?:-[0-9a-fA-F]{4}){3} -[0-9a-fA-F]{12}            # UUID
      | (?:0x)? (?:[0-9a-fA-F]{8}){3,16}                                  # object id, MD5, SHA-1, SHA-2
      | [0-7][0-9A-HJKMNP-TV-Z]{25}                                       # ULID
      | Qm[1-9A-HJ-NP-Za-km-z]{44}                                        # IPFS content id
      | [0-9][0-9/_-]{7,} (?:T[0-9]{2,6}Z?)?                              # number or date
    ) (?![A-Za-z0-9])""",
    re.VERBOSE,
)
_JOINED_WORDS = re.compile(
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z])|[/_-]v?[0-9]*+)++[0-9]{0,4}"
)
_VOWEL = re.compile("[aeiouyAEIOUY]")
_MIN_VOWEL_RATIO = 0.2

# GPT-2-style pre-tokenization pattern, applied before byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ENCODE_CHUNK_CHARS = 1024


class Finding(NamedTuple):
    """A detected span, with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects password assignments, access keys, long hexadecimal strings and random strings.

    A run of at least ``min_length`` key characters is flagged as random if it averages fewer than
    ``min_characters_per_token`` characters per token under the tiktoken ranks in ``ranks_file``. Random base64
    averages about 1.3, random lowercase letters 1.7, and long foreign words more than 2.
    """

    ranks_file: str
    min_length: int = 20
    min_characters_per_token: float = 1.9

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``findings`` (``kind``, ``start``, ``end``). Findings may overlap.

        Texts are scanned in full; null or empty text has no findings. Every row is returned, even if its
        id is null or duplicated. Other columns are ignored. Empty input yields no rows.
        """
        return documents.select(document_id(), self.findings().alias("findings"))

    def findings(self) -> Column:
        """Return a column of the findings in ``text``, sorted by start offset."""

        def scan_batch(texts: pa.Array) -> list[list[Finding]]:
            return [self.find(text) if text else [] for text in self._suspects(texts)]

        return map_column(
            document_text(),
            scan_batch,
            "array<struct<kind: string, start: long, end: long>>",
        )

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace findings with ``[REDACTED]``, merging overlapping spans and preserving all rows and columns.

        Rows without findings, including those with null text, are unchanged. For redacted rows, ``n_chars``
        is recomputed if the column exists.
        """

        def redact_batch(texts: pa.Array) -> list[str | None]:
            return [
                _redact_text(text, self.find(text)) if text else None
                for text in self._suspects(texts)
            ]

        df = documents.select(
            struct("*").alias("row"),
            map_column(document_text(), redact_batch, "string").alias("new"),
        )
        row = col("row").withField("text", coalesce("new", "row.text"))
        if "n_chars" in documents.columns:
            row = row.withField("n_chars", coalesce(length("new"), "row.n_chars"))
        return df.select(row.alias("row")).select("row.*")

    def find(self, text: str) -> list[Finding]:
        """Return the findings in one text, omitting random strings already fully covered by pattern matches."""
        assignments = (
            match
            for match in _ASSIGNMENT.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
        )
        matches = zip(
            PATTERN_KINDS,
            (assignments, _ACCESS_KEY.finditer(text), _LONG_HEX.finditer(text)),
            strict=True,
        )
        findings = [
            Finding(kind, *match.span())
            for kind, kind_matches in matches
            for match in kind_matches
        ]
        covered = bytearray(len(text))
        for _, start, end in findings:
            covered[start:end] = b"\1" * (end - start)
        findings += [
            finding
            for finding in self._random_strings(text)
            if 0 in covered[finding.start : finding.end]
        ]
        return sorted(findings, key=lambda finding: finding.start)

    def _random_strings(self, text: str) -> Iterator[Finding]:
        candidate_pattern = re.compile(
            f"{_KEY_CHARACTER}{{{self.min_length},}}={{0,2}}"
        )
        for candidate in candidate_pattern.finditer(text):
            masked = _KNOWN_IDENTIFIER.sub(
                lambda match: " " * len(match[0]), candidate[0]
            )
            for part in candidate_pattern.finditer(masked):
                if (
                    not _is_word_like(part[0])
                    and self._characters_per_token(part[0])
                    < self.min_characters_per_token
                ):
                    yield Finding(
                        RANDOM_KIND,
                        candidate.start() + part.start(),
                        candidate.start() + part.end(),
                    )

    def _characters_per_token(self, text: str) -> float:
        """Return the mean characters per token, encoding in chunks because BPE is quadratic in word length."""
        encoding = _load_encoding(self.ranks_file)
        step = _ENCODE_CHUNK_CHARS
        return len(text) / sum(
            len(encoding.encode_ordinary(text[i : i + step]))
            for i in range(0, len(text), step)
        )

    def _suspects(self, texts: pa.Array) -> list[str | None]:
        """Replace texts that match no pattern with None. This fast single-pass prefilter rules out most texts."""
        candidate_pattern = f"{_KEY_CHARACTER}{{{self.min_length}}}"
        patterns = (
            f"(?i:{_ASSIGNMENT.pattern})",
            _ACCESS_KEY.pattern,
            _LONG_HEX.pattern,
            candidate_pattern,
        )
        return pc.if_else(
            pc.match_substring_regex(texts, "|".join(patterns)), texts, None
        ).to_pylist()


def _is_word_like(text: str) -> bool:
    """Return whether the text consists of pronounceable words, as in a compound, a path or a code identifier."""
    return bool(_JOINED_WORDS.fullmatch(text)) and len(
        _VOWEL.findall(text)
    ) >= _MIN_VOWEL_RATIO * len(text)


def _redact_text(text: str, findings: list[Finding]) -> str | None:
    """Return the text with its findings redacted, or None if there are no findings."""
    retained_parts, position = [], 0
    for _, start, end in findings:
        if start >= position:
            retained_parts.append(text[position:start])
        position = max(position, end)
    return REDACTION.join([*retained_parts, text[position:]]) if findings else None


@cache
def _load_encoding(ranks_file: str) -> tiktoken.Encoding:
    entries = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        Path(ranks_file).stem,
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
