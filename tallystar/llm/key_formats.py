"""Detect private keys and signed tokens by parsing their structure."""

from __future__ import annotations

import base64
import json
import re

# DER tags used in keys (ITU-T X.690), mapped to their symbols in a layout string.
_DER_TAGS = {
    0x02: "I",
    0x04: "O",
    0x06: "D",
    0x30: "S",
    0xA0: "0",
    0xA1: "1",
    0x81: "1",
}
_DER_CONSTRUCTED_BIT = 0x20
_MAX_NESTING = 16

# ASN.1 layout of each private key type: I = INTEGER, O = OCTET STRING, D = OID, S = SEQUENCE, 0/1 = context tags.
_KEY_LAYOUTS = {
    "rsa_key": re.compile(r"S\(I{9}(S\(.*\))?\)"),
    "dsa_key": re.compile(r"S\(I{6}\)"),
    "ec_key": re.compile(r"S\(IO(0\(.*\))?(1\(.*\))?\)"),
    "pkcs8_key": re.compile(r"S\(IS\(D.*\)O(0\(.*\))?(1(\(.*\))?)?\)"),
    "encrypted_key": re.compile(r"S\(S\(DS\(.*\)\)O\)"),
    "pkcs12_store": re.compile(r"S\(IS\(D0\(O\)\)(S\(S\(.*\)OI?\))?\)"),
}

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Tag and valid versions of an OpenPGP secret-key packet (RFC 9580).
_PGP_SECRET_KEY, _PGP_VERSIONS = 5, range(3, 7)

# Block size in bytes, keyed by the cipher name prefix in a ``DEK-Info`` header (RFC 1423).
_BLOCK_BYTES = {"AES": 16, "ARIA": 16, "CAMELLIA": 16, "SEED": 16, "DES": 8, "IDEA": 8}

# Private key length in bytes for each JSON Web Key (JWK) curve (RFC 7518, RFC 8037, RFC 8812).
_CURVE_BYTES = {
    "P-256": 32,
    "P-384": 48,
    "P-521": 66,
    "secp256k1": 32,
    "Ed25519": 32,
    "Ed448": 57,
    "X25519": 32,
    "X448": 56,
}

# Valid signature lengths in bytes for each JSON Web Signature (JWS) algorithm (RFC 7518, RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049)
    ),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes on invalid input."""
    normalized = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(
            normalized + "=" * (-len(normalized) % 4), validate=True
        )
    except ValueError:
        return b""


def from_hex(text: str) -> bytes:
    """Decode a hex string. Return empty bytes on invalid input."""
    try:
        return bytes.fromhex(text)
    except ValueError:
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the private key type matching the entire input, or None. Public keys and certificates do not match."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh_key" if _is_openssh_key(data) else None
    if _is_pgp_key(data):
        return "pgp_key"
    layout = _parse_der_layout(memoryview(data)) if data.startswith(b"\x30") else None
    return next(
        (
            kind
            for kind, pattern in _KEY_LAYOUTS.items()
            if layout and pattern.fullmatch(layout)
        ),
        None,
    )


def is_signed_token(token: str) -> bool:
    """Check that a three-part JWS has a JSON header, a payload and a signature length valid for its algorithm."""
    header, payload, signature = map(from_base64, token.split("."))
    return bool(payload) and len(signature) in _SIGNATURE_BYTES.get(
        _parse_json_string_fields(header).get("alg"), ()
    )


def is_private_web_key(text: str) -> bool:
    """Check whether the text is a JWK with secret key material of a valid length for its key type and curve."""
    fields = _parse_json_string_fields(text)
    private_len, modulus_len, symmetric_len = (
        len(from_base64(fields.get(name, ""))) for name in "dnk"
    )
    if fields.get("kty") == "RSA":
        return 32 <= modulus_len // 2 < private_len <= modulus_len
    if fields.get("kty") in ("EC", "OKP"):
        return private_len == _CURVE_BYTES.get(fields.get("crv"))
    return fields.get("kty") == "oct" and symmetric_len >= 16


def is_encrypted_key(cipher: str, iv: bytes, ciphertext: bytes) -> bool:
    """Check that the IV is one cipher block and the ciphertext is block-aligned and long enough to hold a key."""
    block_size = _BLOCK_BYTES.get(cipher.partition("-")[0])
    return (
        len(iv) == block_size
        and len(ciphertext) >= 48
        and len(ciphertext) % block_size == 0
    )


def _parse_json_string_fields(document: str | bytes) -> dict[str, str]:
    """Return the string-valued fields of a JSON object, or an empty dict for any other input."""
    try:
        fields = json.loads(document)
    except (ValueError, RecursionError):
        return {}
    return (
        {key: value for key, value in fields.items() if isinstance(value, str)}
        if isinstance(fields, dict)
        else {}
    )


def _parse_der_layout(data: memoryview, depth: int = 0) -> str | None:
    """Return the DER tag layout, such as ``S(IO)``, or None if lengths are inconsistent or nesting is too deep."""
    layout, offset = [], 0
    while offset < len(data):
        if offset + 2 > len(data) or depth > _MAX_NESTING:
            return None
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length >= 0x80:
            num_length_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset = offset + num_length_bytes
            if length < 0x80:
                return None
        if offset + length > len(data):
            return None
        layout.append(_DER_TAGS.get(tag, "?"))
        if tag & _DER_CONSTRUCTED_BIT:
            if (
                child_layout := _parse_der_layout(
                    data[offset : offset + length], depth + 1
                )
            ) is None:
                return None
            layout.append(f"({child_layout})")
        offset += length
    return "".join(layout)


def _is_openssh_key(data: bytes) -> bool:
    """Check the OpenSSH layout: three length-prefixed cipher/KDF fields, a key count of 1, public and private keys."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return int.from_bytes(data[offset : offset + 4]) == 1 and skip_strings(
        offset + 4, 2
    ) == len(data)


def _is_pgp_key(data: bytes) -> bool:
    """Check that the data starts with a secret-key packet and the packet lengths sum to the input length."""
    tag, start, end = _parse_pgp_packet(data, 0)
    if (
        tag != _PGP_SECRET_KEY
        or not start + 32 < end <= len(data)
        or data[start] not in _PGP_VERSIONS
    ):
        return False
    while tag and end < len(data):
        tag, _, end = _parse_pgp_packet(data, end)
    return end == len(data)


def _parse_pgp_packet(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return the tag, body start and body end of an old- or new-format packet. Tag 0 means no valid packet."""
    first, second, third = data[offset : offset + 3].ljust(3, b"\0")
    if first < 0x80:
        return 0, offset, offset
    if first < 0xC0:
        start = offset + 1 + (1 << (first & 3))
        return (
            first >> 2 & 0x0F,
            start,
            start + int.from_bytes(data[offset + 1 : start]),
        )
    if second < 192:
        start, length = offset + 2, second
    elif second < 224:
        start = offset + 3
        length = (second - 192) * 256 + third + 192
    else:
        start = offset + 6
        length = int.from_bytes(data[offset + 2 : offset + 6])
    return first & 0x3F, start, start + length
