"""Tests for secret detection by pattern matching and structural validation.

All keys, tokens and passwords here are synthetic test data and grant no access.
"""

import base64
import json
import random
import re
import textwrap

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm import secret_scan
from panelcast.llm.secret_scan import (
    SECRET_PATTERNS,
    find_secrets,
    redact_secrets,
    scan_text,
)
from tests.llm import corpus
from tests.llm.corpus import documents, prose

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_scan(text):
    findings = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(findings, key=lambda finding: finding[1])


def make_random_bytes(count):
    return random.Random(count).randbytes(count)


def encode_der(tag, *parts):
    body = b"".join(parts)
    length = (
        bytes([len(body)])
        if len(body) < 128
        else b"\x82" + len(body).to_bytes(2, "big")
    )
    return bytes([tag]) + length + body


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4, "big") + part for part in parts)


def encode_base64(content):
    return base64.b64encode(content).decode()


def token(header, signature):
    parts = (json.dumps(header).encode(), b'{"sub":"nobody"}', signature)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_confirmed_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in scan_text(text)
        if kind not in SECRET_PATTERNS
    ]


RSA_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    *(encode_der(2, make_random_bytes(60 + n)) for n in range(8)),
)
ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PBES2_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")), encode_der(0x30)
)
PKCS7_CONTENT_INFO = encode_der(
    0x30,
    encode_der(6, bytes.fromhex("2a864886f70d010701")),
    encode_der(0xA0, encode_der(4, make_random_bytes(150))),
)
PGP_BODY = b"\4" + make_random_bytes(4) + b"\1" + make_random_bytes(294)
KEYS = {
    "rsa_key": RSA_KEY,
    "dsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, make_random_bytes(20 + n)) for n in range(5)),
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, make_random_bytes(32)),
        encode_der(0xA0, encode_der(6, b"\x2a\x03")),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, make_random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30, PBES2_ALGORITHM_ID, encode_der(4, make_random_bytes(200))
    ),
    "pkcs12_store": encode_der(0x30, encode_der(2, b"\3"), PKCS7_CONTENT_INFO),
    "pgp_key": b"\x95\x01\x2c" + PGP_BODY + b"\xb4\x06nobody",
    "openssh_key": b"openssh-key-v1\0%s\0\0\0\1%s"
    % (
        encode_ssh_strings(b"none", b"none", b""),
        encode_ssh_strings(make_random_bytes(51), make_random_bytes(136)),
    ),
}
TEXT_FRAGMENTS = [
    "Token",
    "paſſword",
    "API_key",
    "secret",
    *'" =:é',
    "AKIA",
    "A1B2C3",
    "0a" * 8,
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_pattern_findings_match_reference(text):
    (findings,) = secret_scan._scan_batch(pa.array([text])).to_pylist()
    assert [
        tuple(f.values()) for f in findings if f["kind"] in SECRET_PATTERNS
    ] == reference_scan(text)


@pytest.mark.parametrize("kind", KEYS)
def test_keys_are_confirmed_in_any_encoding(kind):
    key = KEYS[kind]
    lines = textwrap.wrap(encode_base64(key), 64)
    for prefix, body, suffix in [
        ("é key: ", encode_base64(key), "\nand more"),
        ("(", base64.urlsafe_b64encode(key).decode().rstrip("="), ")"),
        ("", key.hex().upper(), ""),
        ("-----BEGIN KEY-----\r\n", "\r\n".join(lines), "\r\n-----END KEY-----"),
        ('"-----BEGIN KEY-----\\n', "\\n".join(lines), '\\n-----END KEY-----"'),
        ("key: |\n  ", "\n  ".join(lines), "\n"),
    ]:
        assert find_confirmed_secrets(prefix + body + suffix) == [(kind, body)]


@pytest.mark.parametrize(
    "content",
    [
        make_random_bytes(300),
        RSA_KEY[:-1],
        RSA_KEY + b"\0",
        RSA_KEY[:8] + bytes([RSA_KEY[8] + 1]) + RSA_KEY[9:],
        KEYS["openssh_key"][:-3],
        KEYS["openssh_key"] + make_random_bytes(16),
        KEYS["pgp_key"][:-1],
        b"\x99\x01\x2c" + PGP_BODY,
        encode_der(0x30, encode_der(2, b"\3"), ED25519_ALGORITHM_ID),
        encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, make_random_bytes(33))),
        encode_der(
            0x30,
            encode_der(2, b"\0"),
            encode_der(0x30, b"\x06\x7f"),
            encode_der(4, encode_der(4, make_random_bytes(32))),
        ),
        b"an ordinary sentence that happens to be encoded",
    ],
)
def test_malformed_keys_and_non_secrets_are_not_confirmed(content):
    assert (
        find_confirmed_secrets(
            f"-----BEGIN RSA PRIVATE KEY-----\n{encode_base64(content)}\n {content.hex()}"
        )
        == []
    )


@pytest.mark.parametrize(
    "gap", [" ", "\n> ", "\n// ", '\\n" +\n    "', "<br />\n", "&#xA;"]
)
def test_pem_keys_are_confirmed_with_any_line_separator(gap):
    def wrap_pem(body):
        return gap.join(["-----BEGIN KEY-----", body, "-----END KEY-----"])

    for kind, key in KEYS.items():
        complete, truncated = (
            gap.join(re.findall(".{1,64}", encode_base64(key_bytes)))
            for key_bytes in (key, key[:-3])
        )
        assert find_confirmed_secrets(wrap_pem(complete)) == [(kind, complete)]
        assert find_confirmed_secrets(wrap_pem(truncated)) == []


@pytest.mark.parametrize(
    "head", [b"\x95\x01\x2c", b"\xc5\xc0\x6c", b"\xc5\xff\0\0\x01\x2c"]
)
def test_pgp_key_span_excludes_checksum_for_any_packet_header(head):
    body = "\n".join(
        textwrap.wrap(encode_base64(head + PGP_BODY + b"\xcd\x06nobody"), 64)
    )
    block = f"-----BEGIN PGP KEY-----\nVersion: none\n\n{body}\n=AbCd\n-----END PGP KEY-----"
    assert find_confirmed_secrets(block) == [("pgp_key", body)]


def test_openssh_key_with_aead_cipher_requires_auth_tag():
    header = encode_ssh_strings(
        b"aes256-gcm@openssh.com", b"bcrypt", make_random_bytes(24)
    )
    key = (
        b"openssh-key-v1\0"
        + header
        + b"\0\0\0\1"
        + encode_ssh_strings(make_random_bytes(51), make_random_bytes(144))
    )
    assert [
        kind
        for kind, _ in find_confirmed_secrets(
            encode_base64(key + make_random_bytes(16))
        )
    ] == ["openssh_key"]
    assert find_confirmed_secrets(encode_base64(key)) == []


@pytest.mark.parametrize(
    ("size", "kinds"), [(160, ["encrypted_key"]), (165, []), (147, [])]
)
def test_encrypted_pem_key_must_align_to_cipher_block_size(size, kinds):
    header = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0F' * 16}"
    body = "\n".join(textwrap.wrap(encode_base64(make_random_bytes(size)), 64))
    block = f"-----BEGIN KEY-----\n{header}\n\n{body}\n-----END KEY-----"
    assert find_confirmed_secrets(block) == [(kind, body) for kind in kinds]


def test_jwt_signature_length_must_match_header_algorithm():
    signed_token = token({"alg": "HS256", "typ": "JWT"}, make_random_bytes(32))
    assert find_confirmed_secrets(f"see.also.{signed_token}.") == [
        ("signed_token", signed_token)
    ]
    for header, size in [
        ({"alg": "HS256"}, 31),
        ({"alg": "none"}, 32),
        (["alg", "HS256"], 32),
    ]:
        assert find_confirmed_secrets(token(header, make_random_bytes(size))) == []


def test_finds_secrets_in_nested_encodings():
    pem = f"-----BEGIN KEY-----\n{encode_base64(RSA_KEY)}\n-----END KEY-----".encode()
    for encoded in (
        encode_base64(pem),
        encode_base64(b"password=not-a-real-one".hex().encode()),
    ):
        assert find_confirmed_secrets(f"data: {encoded}") == [
            ("encoded_secret", encoded)
        ]


@pytest.mark.parametrize(
    "unit",
    ["a", "a" * 30 + ".", "token ", "A" * 25 + "\n", "MII", "-----BEGIN KEY-----"],
)
def test_scans_long_repetitive_input_in_one_pass(unit):
    assert find_confirmed_secrets(unit * 100_000) == []


def test_detection_and_redaction_handle_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        *[(None, f"😀 token = '{'0f' * 20}', AKIA{'X' * 12}.")] * 2,
    ]
    docs = documents(spark, [*rows, (3, f"{long_text} {encode_base64(RSA_KEY)}")])
    scanned_df = find_secrets(corpus.with_clashing_columns(docs))
    corpus.assert_columns_passed_through(scanned_df, replaced=["secrets"])
    assert [list(map(tuple, row.secrets)) for row in scanned_df.collect()] == [
        *[[]] * 2,
        *[[("assign", 2, 51), ("hex", 11, 51), ("access", 54, 70)]] * 2,
        [
            (
                "rsa_key",
                len(long_text) + 1,
                len(long_text) + 1 + len(encode_base64(RSA_KEY)),
            )
        ],
    ]
    redacted = [row.text for row in redact_secrets(docs, mask="#").collect()]
    assert redacted == [None, "", "😀 #', #.", "😀 #', #.", f"{long_text} #"]
    assert find_secrets(documents(spark, [])).collect() == []
