"""Detect credentials in text using regex patterns and structural validation of decoded candidates."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import sanitize_text, with_computed_columns
from tallystar.llm.key_formats import (
    from_base64,
    from_hex,
    is_encrypted_key,
    is_private_web_key,
    is_signed_token,
    detect_private_key_kind,
)

Span = tuple[str, int, int]

# Secrets detected by regex alone: kind -> (pattern, capture group to check, minimum group length).
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
PATTERN_KINDS = tuple(_PATTERNS)

# Candidate patterns. A match is reported only if its decoded bytes pass structural validation.
_PEM_BLOCK_PATTERN = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]|-(?!----))*+)-----END \1-----"
)
_JWT_PATTERN = re.compile(r"(?a)(?<![\w-])(?=(e[wy][\w-]{8,}+\.[\w-]++\.[\w-]++))")
_ENCODED_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
_WRAPPED_BASE64_PATTERN = re.compile(
    r"(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{40,}+(?:(?:\r?\n|\\n)[ \t]*+[A-Za-z0-9+/]{40,}+)*)"
    r"(?:\r?\n|\\n)[ \t]*+[A-Za-z0-9+/]++={0,2}"
)
_JWK_PATTERN = re.compile(r'\{(?=[^{}]*"kty")[^{}]*+\}')

_ESCAPED_NEWLINE_PATTERN = re.compile(r"\\{1,8}[nr]")
_CIPHER_HEADER_PATTERN = re.compile(r"DEK-Info: *([A-Z0-9-]+),([0-9A-Fa-f]+)")
_OTHER_HEADER_PATTERN = re.compile(r"(?:Version|Comment|Charset|Hash): .*")
#: Base64 inside a PEM block. A run preceded by ``=`` is a checksum and is skipped.
_BASE64_RUN_PATTERN = re.compile(r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]+")

#: Linear-time prefilter that matches every text in which the patterns above could find a secret.
_PREFILTER_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|-----BEGIN |"kty"|[A-Za-z0-9+/_-]{24}"""

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def find_secrets(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``secrets`` column with each secret's ``kind``, ``start`` and exclusive ``end``, in code points.

    Regex patterns detect ``assign`` (a password, token or key assignment), ``access`` (a cloud access key id) and
    ``hex`` (24 or more hexadecimal digits). In addition, PEM blocks, JWTs, JSON objects and base64 or hex strings
    are decoded, and reported only if they parse as a private key (``rsa_key``, ``dsa_key``, ``ec_key``,
    ``pkcs8_key``, ``encrypted_key``, ``openssh_key``, ``pgp_key``, ``web_key``), a ``pkcs12_store``, a
    ``signed_token``, or text that itself contains a secret (``encoded_secret``). Encoded strings may be
    line-wrapped, and PEM lines may be quoted or commented out. A validated span nested in another is not reported
    separately. Spans are sorted by start offset, with regex kinds first on ties. Different kinds may overlap.

    Each row is scanned in full and independently, without a shuffle. Null or empty text yields no secrets. An
    existing ``secrets`` column is overwritten; other columns are unchanged.
    """
    return with_computed_columns(
        documents, sanitize_text(text_col), f"secrets {_SPANS_SCHEMA}", _scan
    )


def redact_secrets(
    documents: DataFrame, text_col: str = "text", mask: str = "[SECRET]"
) -> DataFrame:
    """Like :func:`find_secrets`, but also replace each group of overlapping secrets in ``text_col`` with one ``mask``.

    Texts without secrets, including nulls, are unchanged. Span offsets refer to the original text.
    """

    def redact_batch(texts: pa.Array) -> tuple[list, list]:
        (row_spans,) = _scan(texts)
        return row_spans, [
            _mask_spans(texts[i].as_py(), spans, mask) if spans else None
            for i, spans in enumerate(row_spans)
        ]

    masked_col = f"masked_{uuid.uuid4().hex}"
    scanned = with_computed_columns(
        documents,
        sanitize_text(text_col),
        f"secrets {_SPANS_SCHEMA}, {masked_col} string",
        redact_batch,
    )
    return scanned.withColumn(text_col, F.coalesce(masked_col, text_col)).drop(
        masked_col
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    unmasked_parts, offset = [], 0
    for _, start, end in spans:
        if start >= offset:
            unmasked_parts.append(text[offset:start])
        offset = max(offset, end)
    return mask.join([*unmasked_parts, text[offset:]])


def _scan(texts: pa.Array) -> list[list]:
    candidates = pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
    ).to_pylist()
    return [
        [
            sorted(_find_secret_spans(text), key=lambda span: span[1]) if text else []
            for text in candidates
        ]
    ]


def _find_secret_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, group, min_length) in _PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        )
    max_end = 0
    for kind, start, end in sorted(
        _find_validated_spans(text), key=lambda span: (span[1], -span[2])
    ):
        if end > max_end:
            yield kind, start, end
            max_end = end


def _find_validated_spans(text: str) -> Iterator[Span]:
    for match in _PEM_BLOCK_PATTERN.finditer(text):
        if kind := _detect_pem_key_kind(_ESCAPED_NEWLINE_PATTERN.sub("\n", match[2])):
            yield kind, *match.span()
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_token(match[1]):
            yield "signed_token", *match.span(1)
    for match in _JWK_PATTERN.finditer(text):
        if is_private_web_key(match[0]):
            yield "web_key", *match.span()
    for match in _ENCODED_PATTERN.finditer(text):
        if kind := _classify_decoded_bytes(_decode_hex_or_base64(match[0])):
            yield kind, *match.span()
    for match in _WRAPPED_BASE64_PATTERN.finditer(text):
        data = _decode_hex_or_base64(match[0])
        end = match.end()
        # The last matched line may be the first word of the following prose, so retry without it.
        if not data or not (data.isascii() or detect_private_key_kind(data)):
            data = _decode_hex_or_base64(match[1])
            end = match.end(1)
        if kind := _classify_decoded_bytes(data):
            yield kind, match.start(), end


def _detect_pem_key_kind(body: str) -> str | None:
    """Return the kind of private key in a PEM body, if any, tolerating headers and quote or comment markers."""
    cipher = _CIPHER_HEADER_PATTERN.search(body)
    chunks = _BASE64_RUN_PATTERN.findall(
        _OTHER_HEADER_PATTERN.sub("", body[cipher.end() :] if cipher else body).replace(
            "\\/", "/"
        )
    )
    data = from_base64(
        "".join(chunk for chunk in chunks if chunk not in ("+", "//", "///"))
    )
    if cipher:
        return (
            "encrypted_key"
            if is_encrypted_key(cipher[1], from_hex(cipher[2]), data)
            else None
        )
    return detect_private_key_kind(data)


def _decode_hex_or_base64(encoded: str) -> bytes:
    digits = "".join(_ESCAPED_NEWLINE_PATTERN.sub("", encoded).split())
    return from_hex(digits.removeprefix("0x")) or from_base64(digits)


def _classify_decoded_bytes(data: bytes) -> str | None:
    """Return the kind of secret in ``data``, if any. Recursion terminates because each decode shrinks its input."""
    if kind := detect_private_key_kind(data):
        return kind
    if data.isascii() and any(
        kind != "hex" for kind, _, _ in _find_secret_spans(data.decode())
    ):
        return "encoded_secret"
    return None
