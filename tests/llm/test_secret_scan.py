"""Tests for secret scanning. All passwords, tokens and keys here are synthetic and grant no access."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re

import duckdb
import pytest

from tallystar.llm.key_formats import detect_private_key_kind
from tallystar.llm.queries import SECRET_COUNTS_SQL, secret_spans
from tallystar.llm.secret_scan import PATTERN_KINDS, find_secrets, redact_secrets
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_length_prefixed(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def token(header: object, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        b"\xfb" * signature_bytes,
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_base64_lines(data: bytes) -> str:
    return base64.encodebytes(data).decode().rstrip()


def encode_ascii_armor(
    label: str, data: bytes, headers: str = "", checksum: str = ""
) -> str:
    return f"-----BEGIN {label}-----\n{headers}{encode_base64_lines(data)}\n{checksum}-----END {label}-----"


def web_key(kty: str, crv: str | None = None, **lengths: int) -> str:
    key_params = {
        name: base64.urlsafe_b64encode(b"\xfb" * size).decode().rstrip("=")
        for name, size in lengths.items()
    }
    return json.dumps({"kty": kty, "crv": crv, **key_params}, indent=1)


def assert_full_span_detected(
    spark, cases: dict[str, str | None], after: str = " end"
) -> None:
    rows = sorted(
        find_secrets(
            documents(spark, [f"💳 {case}{after}" for case in cases])
        ).collect()
    )
    for row, (case, kind) in zip(rows, cases.items(), strict=True):
        assert row.secrets == ([(kind, 2, 2 + len(case))] if kind else []), case


NUMBER = encode_der(0x02, b"\x7f\xf1" * 32)
ALGORITHM = encode_der(0x30, encode_der(0x06, b"\x2b\x65\x70"))
KEYS = {
    "rsa_key": encode_der(0x30, encode_der(0x02, b"\0"), *[NUMBER] * 8),
    "dsa_key": encode_der(0x30, encode_der(0x02, b"\0"), *[NUMBER] * 5),
    "ec_key": encode_der(
        0x30,
        encode_der(0x02, b"\1"),
        encode_der(0x04, b"\xf3" * 32),
        encode_der(0xA0, encode_der(0x06, b"\x2a\x86\x48")),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        ALGORITHM,
        encode_der(0x04, encode_der(0x04, b"\xf3" * 32)),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(0x06, b"\x2a"), ALGORITHM),
        encode_der(0x04, b"\xf3" * 64),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(b"pub", b"\xf3" * 64),
    "pkcs12_store": encode_der(
        0x30,
        encode_der(0x02, b"\3"),
        encode_der(
            0x30,
            encode_der(0x06, b"\x2a"),
            encode_der(0xA0, encode_der(0x04, b"\xf3" * 200)),
        ),
    ),
    "pgp_key": b"\xc5\xc0\x08\x04" + b"\xf3" * 199,
}
PUBLIC_KEY = encode_der(0x30, ALGORITHM, encode_der(0x03, b"\xf3" * 33))


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("kind", KEYS)
def test_key_detection_rejects_truncated_or_padded_keys(kind):
    assert detect_private_key_kind(KEYS[kind]) == kind
    assert detect_private_key_kind(KEYS[kind] + b"\0") is None
    assert not any(
        detect_private_key_kind(KEYS[kind][:end]) for end in range(len(KEYS[kind]))
    )


def test_reports_only_structurally_valid_candidates(spark):
    wrong_inner_length = KEYS["rsa_key"].replace(NUMBER, b"\x02\x3f" + NUMBER[2:], 1)
    cases = {
        encode_ascii_armor("RSA PRIVATE KEY", KEYS["rsa_key"]): "rsa_key",
        encode_ascii_armor("OPENSSH PRIVATE KEY", KEYS["openssh_key"]).replace(
            "\n", "\\n"
        ): "openssh_key",
        base64.b64encode(KEYS["pkcs8_key"]).decode(): "pkcs8_key",
        KEYS["ec_key"].hex().upper(): "ec_key",
        token({"alg": "HS256", "typ": "JWT"}, 32): "signed_token",
        token({"kid": "1", "alg": "RS256"}, 256): "signed_token",
        base64.b64encode(
            b"user=nobody password=made-up-1".hex().encode()
        ).decode(): "encoded_secret",
        encode_ascii_armor("RSA PRIVATE KEY", wrong_inner_length): None,
        encode_ascii_armor("PUBLIC KEY", PUBLIC_KEY): None,
        token({"alg": "HS256"}, 31): None,
        token({"alg": "none"}, 1): None,
        base64.b64encode(b"nothing but some harmless prose").decode(): None,
    }
    assert_full_span_detected(spark, cases)


def test_detects_armored_keys_with_headers_quoting_or_comment_prefixes(spark):
    plain_pem = encode_ascii_armor("RSA PRIVATE KEY", KEYS["rsa_key"])
    encryption_headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: {},{}\n\n"
    legacy_packets = b"\x95\x00\x40\x04" + b"\xf3" * 63 + b"\xb4\x06nobody"
    cases = {
        **{
            plain_pem.replace("\n", sep): "rsa_key"
            for sep in ["\n> ", "\r\n# ", "\n// ", '\\n" +\n  "', "\\\\n", " "]
        },
        plain_pem.replace("/", "\\/"): "rsa_key",
        encode_ascii_armor("PRIVATE KEY", KEYS["pkcs8_key"]): "pkcs8_key",
        encode_ascii_armor(
            "PGP PRIVATE KEY BLOCK", legacy_packets, "Comment: made up\n\n", "=AbCd\n"
        ): "pgp_key",
        encode_ascii_armor(
            "RSA PRIVATE KEY",
            b"\xf3" * 96,
            encryption_headers.format("AES-128-CBC", "AB" * 16),
        ): "encrypted_key",
        encode_ascii_armor(
            "RSA PRIVATE KEY",
            b"\xf3" * 95,
            encryption_headers.format("AES-128-CBC", "AB" * 16),
        ): None,
        encode_ascii_armor(
            "RSA PRIVATE KEY",
            b"\xf3" * 96,
            encryption_headers.format("DES-EDE3-CBC", "AB" * 16),
        ): None,
        encode_ascii_armor("PGP PRIVATE KEY BLOCK", legacy_packets[:-1]): None,
        encode_ascii_armor("PGP PUBLIC KEY BLOCK", b"\x99" + legacy_packets[1:]): None,
        "-----BEGIN PRIVATE KEY-----\nyour key goes here\n-----END PRIVATE KEY-----": None,
    }
    assert_full_span_detected(spark, cases)


@pytest.mark.parametrize("after", [" end", "\nThen prose goes on."])
def test_detects_full_span_of_line_wrapped_keys_and_jwks(spark, after):
    cases = {
        encode_base64_lines(KEYS["rsa_key"]).replace("\n", "\n    "): "rsa_key",
        encode_base64_lines(
            encode_der(0x30, encode_der(0x02, b"\1"), encode_der(0x04, b"\xf3" * 107))
        ): "ec_key",
        KEYS["dsa_key"].hex("\n", -30).upper(): "dsa_key",
        encode_base64_lines(
            encode_ascii_armor("RSA PRIVATE KEY", KEYS["rsa_key"]).encode()
        ): "encoded_secret",
        web_key("RSA", n=256, d=256): "web_key",
        web_key("EC", "P-384", x=48, y=48, d=48): "web_key",
        web_key("oct", k=16): "web_key",
        encode_base64_lines(KEYS["rsa_key"][:-1]): None,
        web_key("RSA", n=256): None,
        web_key("EC", "P-384", d=32): None,
    }
    assert_full_span_detected(spark, cases, after)


def test_decodes_deeply_nested_base64(spark):
    cases = {
        "password=made-up-1 for nobody": "encoded_secret",
        "nothing but some harmless prose": None,
    }
    for _ in range(30):
        cases = {
            encode_base64_lines(case.encode()): kind for case, kind in cases.items()
        }
    assert_full_span_detected(spark, cases)


def test_secret_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "ToKen",
        "toKen",
        "API_KEY",
        "paſswd",
        "=",
        ": ",
        " ",
        '"',
        "abcde",
        "0a1b2c3d4e5f",
        "💳",
    ]
    fragments += ["AKIA", "MADEUP23", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(500)),
        "x " * 10**6 + "secret=made-up",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for row in secret_spans(spark, str(tmp_path)).collect():
        spans = reference_secret_spans(texts[row.doc_id] or "")
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )


def test_sample_corpus_counts_match_sql_definition(spark, medium_dir):
    expected = duckdb.sql(
        f"WITH documents AS (FROM '{medium_dir}/documents.parquet') {SECRET_COUNTS_SQL}"
    )
    assert_same_rows(
        secret_spans(spark, medium_dir).select(expected.columns).collect(),
        expected.fetchall(),
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f"é token={'ab' * 16} and AKIA{'X' * 16}!",
        "token=short",
        *EDGE_CASE_TEXTS,
    ]
    redacted = sorted(
        redact_secrets(with_conflicting_columns(documents(spark, texts))).collect()
    )
    assert [row.text for row in redacted] == ["é [SECRET] and [SECRET]!", *texts[1:]]
    assert redact_secrets(documents(spark, [])).collect() == []
