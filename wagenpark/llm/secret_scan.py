"""Secret detection in text, using regex patterns and the entropy of long tokens."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagenpark.llm.documents import valid_text


class SecretPattern(NamedTuple):
    """A regex whose last group (or whole match, without groups) is a secret if at least `min_length` characters long."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """Flags a run of `characters` as a secret if any `window` in it has at least `min_entropy` bits per character."""

    kind: str
    characters: str
    window: int
    min_entropy: float


class AllowList(NamedTuple):
    """Patterns that suppress an entropy finding by matching its whole token or the text immediately before that token."""

    tokens: Sequence[str]
    contexts: Sequence[str]


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 24),
)

# Smallest alphabet first. Nearly all random strings over an alphabet have a window above its entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.0),
    CharacterClass("entropy_base32", "0-9A-Z", 20, 3.5),
    CharacterClass("entropy_base64", r"0-9A-Za-z+/_\-", 24, 4.0),
)

ALLOW_LIST = AllowList(
    tokens=(
        r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # a UUID
        r"[0-9+/_-]+|[a-z+/_-]+|[A-Z+/_-]+",  # numbers, or all-lowercase or all-uppercase words
        r"[a-z]*+([A-Z][a-z]{2,}+)++",  # a capitalised word or a camelCase identifier
        r"[/_-]*+((?>[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[0-9]{0,2}+([/_-]++|$))++",  # a path, or words joined by dashes
        r"(?i).*(example|placeholder|redacted|xxxxxx|abcdefgh|01234567).*",  # a placeholder or sequential characters
        r"(?i)(md5|sha[0-9]+)-.*",  # an integrity digest
    ),
    contexts=(
        r"(?i)\b(md5|sha-?[0-9]+|checksum|commit|digest|etag)\W{0,4}",
        r";base64,",
    ),
)

_CONTEXT_LENGTH = 40
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: AllowList = ALLOW_LIST,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan the full `text` and add a `secrets` column of likely credentials, as (`kind`, `start`, `end`) spans.

    Each pattern is matched independently, leftmost first and without overlap, and its matches are never suppressed.
    A high-entropy run is reported once, in full, under the first class that detects it, unless it is allow-listed.
    Offsets are in code points and ends are exclusive. Spans may overlap, and are sorted by start, then by the order of
    `patterns` and `classes`. A pattern's span covers only the secret or, with `whole_matches`, the entire match,
    including a prefix such as `token=`.

    All rows and columns are preserved, except that an existing `secrets` column is replaced. A null or empty text has
    no spans. Rows are scanned independently, without a shuffle, so null ids, duplicate rows and empty input need no
    special handling.
    """
    scanner = _SecretScanner(patterns, classes, allow_list, whole_matches)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_secret_spans(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.spans(text.as_py()) for text in texts], _SPANS_TYPE)

    return docs.withColumn("secrets", find_secret_spans(valid_text()))


def redacted_text(mask: str = "[SECRET]") -> Column:
    """Return `text` with the spans from `find_secrets` replaced by `mask`, merging overlapping spans."""

    def iter_redacted_segments(text: str, spans: list[dict]) -> Iterator[str]:
        offset = 0
        for span in spans:
            if span["start"] >= offset:
                yield text[offset : span["start"]] + mask
            offset = max(offset, span["end"])
        yield text[offset:]

    @F.arrow_udf("string")
    def redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), secrets.to_pylist(), strict=True)
        return pa.array(
            [
                text and "".join(iter_redacted_segments(text, spans))
                for text, spans in rows
            ],
            pa.string(),
        )

    return redact(F.make_valid_utf8("text"), "secrets")


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window of a string, updating two character counts per step."""
    # Fixed-point arithmetic prevents rounding drift in the running sum of count * log2(count).
    scale = 1 << 40
    terms = [
        round(scale * count * log2(count or 1)) for count in range(window_size + 1)
    ]
    counts, total = Counter(), 0
    for index, incoming in enumerate(text):
        if index >= window_size:
            outgoing = text[index - window_size]
            counts[outgoing] -= 1
            total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if index >= window_size - 1:
            yield round((terms[window_size] - total) / (scale * window_size), 9)


class _SecretScanner:
    def __init__(
        self,
        patterns: Sequence[SecretPattern],
        classes: Sequence[CharacterClass],
        allow_list: AllowList,
        whole_matches: bool,
    ) -> None:
        self._whole_matches = whole_matches
        self._shapes = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in patterns]
        self._classes = [
            (rule, re.compile(f"[{rule.characters}]{{{rule.window},}}"))
            for rule in classes
        ]
        self._tokens = [re.compile(pattern) for pattern in allow_list.tokens]
        self._contexts = [
            re.compile(rf"{pattern}\Z") for pattern in allow_list.contexts
        ]
        alphabet = "".join(rule.characters for rule in classes)
        min_window = min(rule.window for rule in classes)
        self._candidate = re.compile(f"[{alphabet}]{{{min_window},}}")

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        return sorted(
            [*self._by_shape(text), *self._by_entropy(text)], key=lambda span: span[1]
        )

    def _by_shape(self, text: str) -> Iterator[tuple[str, int, int]]:
        for rule, pattern in self._shapes:
            span_group = 0 if self._whole_matches else pattern.groups
            for match in pattern.finditer(text):
                if (
                    match.end(pattern.groups) - match.start(pattern.groups)
                    >= rule.min_length
                ):
                    yield rule.kind, *match.span(span_group)

    def _by_entropy(self, text: str) -> Iterator[tuple[str, int, int]]:
        for token in self._candidate.finditer(text):
            if self._is_allowed(token):
                continue
            kind_by_span = {}
            for rule, pattern in self._classes:
                for match in pattern.finditer(text, *token.span()):
                    if any(
                        entropy >= rule.min_entropy
                        for entropy in window_entropies(match[0], rule.window)
                    ):
                        kind_by_span.setdefault(match.span(), rule.kind)
            yield from ((kind, *span) for span, kind in kind_by_span.items())

    def _is_allowed(self, token: re.Match) -> bool:
        context = token.string[max(0, token.start() - _CONTEXT_LENGTH) : token.start()]
        is_allowed_context = any(pattern.search(context) for pattern in self._contexts)
        return is_allowed_context or any(
            pattern.fullmatch(token[0]) for pattern in self._tokens
        )
