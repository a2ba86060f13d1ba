"""Detect and redact secrets using known patterns and a compression-based novelty score.

Three regexes match the common formats. In addition, every token-like string that follows a
sensitive keyword is a candidate. Its novelty is the number of bytes it adds to the Zstandard
compressed size of the surrounding text, using a compression dictionary of identifiers. Names,
placeholders and words compress well against the dictionary and context, so they score low. Random
keys do not, and are reported.

A secret may have multiple parts, such as the lines of a private key or the sections of a signed
token. A string separated from a candidate only by dots or whitespace is therefore also a candidate,
and the parts of a secret are scored both individually and together.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import select_id_and_text, sanitize_text
from tillworks.llm.tasks import map_batches, map_column

# Span kinds, in tie-break order for spans with the same start.
ASSIGN, ACCESS, HEX, NOVEL = KINDS = ("assign", "access", "hex", "novel")

DICTIONARY_SIZE = 4096

# Words common near credentials in code and documentation, included regardless of the corpus.
COMMON_IDENTIFIERS = """
    access account admin api application auth authentication authorization bearer cache callback
    certificate change changeme client config configuration connection context create credentials
    current data database default development dummy encrypted endpoint env environment example
    expires factory file from generate get handler header here host identifier insert key length
    load local localhost manager name options parameter password path placeholder private process
    production provider public read redacted refresh replace request required response sample
    secret server service session settings store string test token type update user username value
    variable with your 0123456789 abcdefghijklmnopqrstuvwxyz
""".split()

_MIN_ASSIGNED_LENGTH = 6
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_KNOWN_PATTERNS = {
    ACCESS: re.compile("AKIA[A-Z0-9]{16,}"),
    HEX: re.compile("[0-9a-f]{24,}"),
}

_CANDIDATE = re.compile("[A-Za-z0-9+/_-]{16,}={0,2}")
# Line breaks are escaped in string literals, so the escape's letter may start the next part.
# A dot-delimited part that is too short to score does not end the secret.
_PART_SEPARATOR = re.compile(r"(?:\.[A-Za-z0-9+/_=-]++(?=\.)|[.\s]|\\[nr]?)++")
# If a key's last line is too short to score on its own, it is merged with the previous line.
_SHORT_LAST_LINE = re.compile(
    r"(?:\s|\\[nr])++[A-Za-z0-9+/]{1,15}={0,2}(?=(?:\s|\\[nr])++-----END )"
)
_IDENTIFIER_PART = re.compile("(?:[A-Z]|(?<![a-z]))[a-z]{4,15}(?![a-z])")
_SENSITIVE_KEYWORD = re.compile(
    r"pass(?:word|wd|phrase)|pwd|secret|token|credential|bearer|authorization|signature|cookie"
    r"|(?:key|auth)s?(?![a-z])|://[^\s/:@]+:\Z",
    re.ASCII | re.IGNORECASE,
)


class Span(NamedTuple):
    """A match with zero-based code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class NoveltyConfig:
    """Settings for compression-based secret detection.

    A candidate is reported if its compression cost is at least ``min_bytes_per_char``. A sensitive
    keyword must occur within ``reach`` characters before it, or before the first part of a
    multi-part secret. The compressor is primed with ``identifiers`` and with ``context`` characters
    on either side of the candidate.
    """

    identifiers: Sequence[str] = ()
    min_bytes_per_char: float = 0.7
    reach: int = 48
    context: int = 512


def learn_identifiers(docs: DataFrame, size: int = DICTIONARY_SIZE) -> list[str]:
    """Return the top ``size`` words and identifier parts, by descending document frequency.

    Only short letter sequences are counted, so a widely leaked key cannot enter the dictionary.
    """
    parts = F.array_distinct(
        F.regexp_extract_all(sanitize_text(), F.lit("[A-Za-z][a-z]{4,15}"), 0)
    )
    counts = docs.select(F.explode(parts).alias("part")).groupBy("part").count()
    top_parts = counts.filter("count > 1").orderBy(F.desc("count"), "part").limit(size)
    return top_parts.toArrow()["part"].to_pylist()


def find_secrets(docs: DataFrame, config: NoveltyConfig = NoveltyConfig()) -> DataFrame:
    """Scan each row's full text and return ``doc_id`` and ``spans``, sorted by start, then kind.

    - ``assign``: a keyword such as ``password``, then ``:`` or ``=``, then six or more characters.
    - ``access``: ``AKIA`` followed by sixteen or more uppercase letters or digits.
    - ``hex``: 24 or more lowercase hexadecimal digits.
    - ``novel``: an incompressible candidate not fully covered by spans of the other kinds.

    Spans of different kinds may overlap. Null or empty text has no spans. Rows are scanned
    independently, regardless of id, and empty input returns an empty result.
    """

    def scan_batch(batch: pa.RecordBatch) -> tuple:
        return batch["doc_id"], list(
            map(SecretScanner(config).spans, batch["text"].to_pylist())
        )

    spans_field = "spans array<struct<kind: string, start: long, end: long>>"
    return map_batches(
        select_id_and_text(docs), scan_batch, f"doc_id long, {spans_field}"
    )


def redact_secrets(
    docs: DataFrame, config: NoveltyConfig = NoveltyConfig(), mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the spans reported by ``find_secrets`` with ``mask``, keeping all rows and columns.

    Null text stays null. If an ``n_chars`` column exists, it is recomputed for modified rows.
    """

    def redact(texts: pa.Array) -> list[str]:
        scanner = SecretScanner(config)
        return [
            _mask_spans(text, scanner.spans(text), mask) for text in texts.to_pylist()
        ]

    redacted = map_column(docs.sparkSession, sanitize_text(), redact, "string")
    changed = redacted != sanitize_text()
    updates = {"text": redacted, "n_chars": F.length(redacted)}
    return docs.withColumns(
        {
            name: F.when(changed, value).otherwise(F.col(name))
            for name, value in updates.items()
            if name in docs.columns
        }
    )


class SecretScanner:
    """Scans texts for secrets, reusing a single dictionary-primed compressor."""

    def __init__(self, config: NoveltyConfig):
        self._novelty = config
        # Matches near the end of the dictionary compress best, so the most frequent words go last.
        case_funcs = (str.upper, str.capitalize, str.lower)
        case_variants = (
            to_case(word) for to_case in case_funcs for word in COMMON_IDENTIFIERS
        )
        content = "_".join([*reversed(config.identifiers), *case_variants]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=19)
        self._compressor = zstandard.ZstdCompressor(
            19, dictionary, write_content_size=False
        )

    def spans(self, text: str) -> list[Span]:
        known_spans = list(_match_known_patterns(text))
        covered = bytearray(len(text))
        for _, start, end in known_spans:
            covered[start:end] = b"\1" * (end - start)
        novel_spans = []
        threshold = self._novelty.min_bytes_per_char
        for parts in _group_secret_parts(text, self._candidates(text)):
            is_novel_group = (
                len(parts) > 1
                and self._bytes_per_char_together(text, parts) >= threshold
            )
            novel_spans += [
                Span(NOVEL, start, end)
                for start, end in parts
                if 0 in covered[start:end]
                and (
                    is_novel_group or self.bytes_per_char(text, start, end) >= threshold
                )
            ]
        return sorted(
            known_spans + novel_spans,
            key=lambda span: (span.start, KINDS.index(span.kind)),
        )

    def bytes_per_char(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that the candidate adds to its context.

        Other occurrences in the context are replaced by their word parts, so a reused identifier
        compresses well but a repeated key does not.
        """
        candidate = text[start:end]
        width = self._novelty.context
        raw_context = (
            text[end : end + width] + "\n" + text[max(start - width, 0) : start]
        )
        context = raw_context.replace(
            candidate, "_".join(_IDENTIFIER_PART.findall(candidate))
        )
        return (self._size(context + candidate) - self._size(context)) / len(candidate)

    def _bytes_per_char_together(
        self, text: str, parts: Sequence[tuple[int, int]]
    ) -> float:
        """Score the concatenated parts, since an individual part may compress well by chance."""
        group_start = parts[0][0]
        group_end = parts[-1][1]
        width = self._novelty.context
        before = text[max(group_start - width, 0) : group_start]
        after = text[group_end : group_end + width]
        joined = "".join(text[start:end] for start, end in parts)
        return self.bytes_per_char(
            before + joined + after, len(before), len(before) + len(joined)
        )

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        end = 0
        for match in _CANDIDATE.finditer(text):
            start = match.start()
            if match.end() <= end:
                continue
            is_continuation = end and _PART_SEPARATOR.fullmatch(text, end, start)
            if is_continuation or _SENSITIVE_KEYWORD.search(
                text, max(start - self._novelty.reach, 0), start
            ):
                end = (_SHORT_LAST_LINE.match(text, match.end()) or match).end()
                yield start, end
            else:
                end = 0

    def _size(self, text: str) -> int:
        return len(self._compressor.compress(text.encode()))


def _match_known_patterns(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield Span(ASSIGN, *match.span())
    for kind, pattern in _KNOWN_PATTERNS.items():
        for match in pattern.finditer(text):
            yield Span(kind, *match.span())


def _group_secret_parts(
    text: str, candidates: Iterable[tuple[int, int]]
) -> Iterator[list[tuple[int, int]]]:
    """Group candidates by secret: dot-separated sections, or fixed-width lines plus a last line."""
    parts = []

    def continues_group(start: int, end: int) -> bool:
        gap = text[parts[-1][1] : start]
        first_len, previous_len, current_len = (
            b - a for a, b in (parts[0], parts[-1], (start, end))
        )
        is_wrapped = previous_len == first_len and (
            current_len == first_len or len(parts) > 1
        )
        return (is_wrapped or gap[:1] == gap[-1:] == ".") and bool(
            _PART_SEPARATOR.fullmatch(gap)
        )

    for candidate in candidates:
        if parts and not continues_group(*candidate):
            yield parts
            parts = []
        parts.append(candidate)
    if parts:
        yield parts


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
