"""Detect secrets in text by pattern matching and structural validation of encoded candidates.

Matches of three patterns are reported directly. Any other long base64 or hex run is only a
candidate: it is decoded, then reported if it parses as a private key, is a signed token, or decodes
to text containing a secret. Images, hashes and certificates therefore add no further findings.
"""

from __future__ import annotations

import binascii
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from panelcast.functions.values import column
from panelcast.llm.columns import map_texts, text_of
from panelcast.llm.key_formats import is_signed_token, detect_private_key_format

# (regex, minimum capture length) for password assignments, cloud access keys and long hex strings.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
# A run of standard or URL-safe base64, which also covers hex. Lines may be wrapped and indented,
# and line breaks may be JSON-escaped.
LINE_BREAK_PATTERN = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[ \t]*")
ENCODED_RUN_PATTERN = re.compile(
    rf"(?<![\w+/-])(?:(?<=\\)n)?((?:[\w+/-]{{20,}}{LINE_BREAK_PATTERN.pattern})*[\w+/-]{{20,}}={{0,2}})"
    rf"(?=({LINE_BREAK_PATTERN.pattern}[\w+/-]*={{0,2}})?)",
    re.ASCII,
)
ARMOUR_LINE_PATTERN = re.compile(r"-----(BEGIN|END) [A-Z0-9 ]+-----")
# Captures base64 words between armour lines, skipping escapes, tags and character references.
ARMOURED_WORD_PATTERN = re.compile(
    r"\\[nrt]|</?\w+ ?/?>|&#?\w+;|([A-Za-z0-9+/=]{3,})", re.ASCII
)
# Header of a fully encrypted key. Its initialisation vector (IV) is one cipher block long.
CIPHER_HEADER_PATTERN = re.compile(r"DEK-Info: *[A-Z0-9-]+,((?:[0-9A-Fa-f]{16}){1,2})")
MIN_FULL_LINE_LENGTH = 20
JWT_PATTERN = re.compile(
    r"(?<![\w-])(?=(([\w-]{16,})\.[\w-]*\.([\w-]{20,})))", re.ASCII
)
# Matches every text that has a finding. Evaluated per batch by a linear-time regex engine.
PREFILTER_PATTERN = rf"{SECRET_PATTERNS['assign'][0]}|AKIA|[\w+/-]{{20}}"
TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "=")

FINDINGS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
Finding = tuple[str, int, int]


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``secrets`` column: a possibly empty list of (``kind``, ``start``, ``end``) findings.

    Offsets are in code points, end-exclusive, and span the whole match. Findings are sorted by
    start, with ``SECRET_PATTERNS`` kinds first on ties. Findings of different kinds may overlap.
    No shuffle is required.
    """
    findings = map_texts(docs.sparkSession, _scan_batch, FINDINGS_TYPE, text_of(text))
    return docs.withColumn("secrets", findings)


def redact_secrets(
    docs: DataFrame, text: str = "text", mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each finding with ``mask``, merging overlapping spans. Null texts stay null."""
    redacted = map_texts(
        docs.sparkSession, partial(_redact_batch, mask), pa.string(), text_of(text)
    )
    return docs.withColumn(text, coalesce(redacted, column(text)))


def scan_text(text: str) -> list[Finding]:
    """Return all findings in a text, sorted by start offset."""
    by_start = {
        finding[1]: finding
        for finding in chain(_find_encoded_secrets(text), _find_armoured_keys(text))
    }
    findings = [
        *_find_pattern_matches(text),
        *_find_signed_tokens(text),
        *by_start.values(),
    ]
    return sorted(findings, key=lambda finding: finding[1])


def _scan_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [scan_text(text) if text else [] for text in _prefilter_texts(texts)],
        FINDINGS_TYPE,
    )


def _redact_batch(mask: str, texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and _redact(text, mask) for text in _prefilter_texts(texts)], pa.string()
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts, replacing those that do not match the prefilter with None."""
    match_flags = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        texts[i].as_py() if is_match else None for i, is_match in enumerate(match_flags)
    ]


def _redact(text: str, mask: str) -> str:
    segments, last_end = [], 0
    for _, start, end in scan_text(text):
        if start >= last_end:
            segments.append(text[last_end:start])
        last_end = max(last_end, end)
    return mask.join([*segments, text[last_end:]])


def _find_pattern_matches(text: str) -> Iterator[Finding]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield kind, *match.span()


def _find_signed_tokens(text: str) -> Iterator[Finding]:
    for match in JWT_PATTERN.finditer(text):
        if is_signed_token(_decode_base64(match[2]), _decode_base64(match[3])):
            yield "signed_token", *match.span(1)


def _find_encoded_secrets(text: str) -> Iterator[Finding]:
    """Yield runs that decode to secrets.

    A short trailing line may be unrelated text, so the run is tried with and without it.
    """
    for match in ENCODED_RUN_PATTERN.finditer(text):
        start, ends = match.start(1), [match.end(1)]
        if match[2] and not match[1].endswith("=") and "-----" not in match[2]:
            ends.insert(0, match.end(2))
        for end in ends:
            if kind := _classify_encoded_run(
                LINE_BREAK_PATTERN.sub("", text[start:end])
            ):
                yield kind, start, start + len(text[start:end].rstrip())
                break


def _find_armoured_keys(text: str) -> Iterator[Finding]:
    """Yield validated ASCII-armoured keys, ignoring any noise between their base64 lines.

    Noise includes whitespace from text extraction, email quote markers and string literal quotes.
    """
    for begin, end in pairwise(ARMOUR_LINE_PATTERN.finditer(text)):
        if (begin[1], end[1]) != ("BEGIN", "END"):
            continue
        header = CIPHER_HEADER_PATTERN.search(text, begin.end(), end.start())
        body_words = ARMOURED_WORD_PATTERN.finditer(
            text, (header or begin).end(), end.start()
        )
        lines, tail = _split_lines_and_tail(word for word in body_words if word[1])
        # The tail may be a checksum or unrelated text, which is only detectable for parseable keys.
        for candidate_lines in [lines + tail] if header else [lines + tail, lines]:
            content = _decode_base64("".join(line[1] for line in candidate_lines))
            is_block_aligned = (
                header and content and len(content) % (len(header[1]) // 2) == 0
            )
            if kind := (
                "encrypted_key"
                if is_block_aligned
                else detect_private_key_format(content)
            ):
                yield kind, candidate_lines[0].start(), candidate_lines[-1].end()
                break


def _split_lines_and_tail(
    words: Iterable[re.Match],
) -> tuple[list[re.Match], list[re.Match]]:
    """Return the full-length lines and the next short word, if any, which may be the last line."""
    lines, tail = [], []
    for word in words:
        if len(word[1]) >= MIN_FULL_LINE_LENGTH:
            lines.append(word)
            tail = []
        elif lines and not tail:
            tail = [word]
    return lines, tail


def _classify_encoded_run(encoded: str) -> str | None:
    """Return the kind of secret a run decodes to, or None.

    Each decoding step shrinks the input, so the recursion is shallow.
    """
    for content in filter(None, (_decode_hex(encoded), _decode_base64(encoded))):
        if kind := detect_private_key_format(content):
            return kind
        try:
            decoded_text = content.decode()
        except UnicodeDecodeError:
            continue
        if any(kind != "hex" for kind, _, _ in scan_text(decoded_text)):
            return "encoded_secret"
    return None


def _decode_hex(encoded: str) -> bytes:
    try:
        return bytes.fromhex(encoded.removeprefix("0x"))
    except ValueError:
        return b""


def _decode_base64(encoded: str) -> bytes:
    try:
        return binascii.a2b_base64(encoded.translate(TO_STANDARD_BASE64) + "==")
    except binascii.Error:
        return b""
