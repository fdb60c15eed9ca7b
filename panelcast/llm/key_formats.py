"""Detect private keys and signed tokens by parsing their structure."""

from __future__ import annotations

import json
import re

# DER tag for an ASN.1 SEQUENCE.
DER_SEQUENCE_TAG = 0x30
# Field tags of each private key format, in hex: 02 is an INTEGER, 04 an OCTET STRING, 30 a
# SEQUENCE, and a0, a1 and 81 are optional fields. Public keys and certificates do not match.
DER_KEY_FIELDS = {
    "rsa_key": re.compile("(02){9}(30)?"),
    "dsa_key": re.compile("(02){6}"),
    "ec_key": re.compile("0204(a0)?(a1)?"),
    "pkcs8_key": re.compile("023004(a0)?(81|a1)?"),
    "encrypted_key": re.compile("3004"),
    "pkcs12_store": re.compile("0230(30)?"),
}
DER_KEY_VERSIONS = (b"\x00", b"\x01")
# OID prefixes of the PKCS #5 and PKCS #12 encryption schemes.
ENCRYPTION_SCHEME_OIDS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
# Version and content type OID of a PKCS #12 keystore.
PKCS12_HEADER = (b"\x03", bytes.fromhex("2a864886f70d010701"))
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Ciphers that append a 16-byte authentication tag to an OpenSSH key.
AEAD_CIPHER_PATTERN = re.compile(
    rb"(aes128-gcm|aes256-gcm|chacha20-poly1305)@openssh\.com"
)
# OpenPGP (RFC 9580) secret key packet tag, versions and algorithm ids.
PGP_SECRET_KEY_TAG = 5
PGP_VERSIONS = (4, 5, 6)
PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
# Valid JWT signature lengths in bytes, keyed by the algorithm in the header.
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{scheme}{bits}": range(128, 2049)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def detect_private_key_format(content: bytes) -> str | None:
    """Return the key format if the entire input parses as a private key, otherwise None."""
    try:
        if content.startswith(OPENSSH_MAGIC):
            return _detect_openssh_format(content)
        return (
            _detect_der_format(content)
            if content[0] == DER_SEQUENCE_TAG
            else _detect_pgp_format(content)
        )
    except (ValueError, IndexError):
        return None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Return whether the header is a JSON object whose algorithm matches the signature length."""
    try:
        return len(signature) in SIGNATURE_BYTES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _detect_der_format(content: bytes) -> str | None:
    [(_, body)] = _parse_der_fields(content)
    fields = _parse_der_fields(body)
    stack = list(fields)
    while stack:
        tag, value = stack.pop()
        if tag & 0x20:
            stack += _parse_der_fields(value)
    tags = bytes(tag for tag, _ in fields).hex()
    kind = next(
        (name for name, pattern in DER_KEY_FIELDS.items() if pattern.fullmatch(tags)),
        None,
    )
    if kind == "encrypted_key":
        scheme_oid = _parse_der_fields(fields[0][1])[0][1]
        return kind if scheme_oid.startswith(ENCRYPTION_SCHEME_OIDS) else None
    if kind == "pkcs12_store":
        return (
            kind
            if (fields[0][1], _parse_der_fields(fields[1][1])[0][1]) == PKCS12_HEADER
            else None
        )
    if kind == "pkcs8_key" and len(_parse_der_fields(fields[2][1])) != 1:
        return None
    return kind if fields[0][1] in DER_KEY_VERSIONS else None


def _parse_der_fields(content: bytes) -> list[tuple[int, bytes]]:
    """Parse the entire input into DER (tag, value) pairs."""
    fields, pos = [], 0
    while pos < len(content):
        tag = content[pos]
        length = content[pos + 1]
        pos = pos + 2
        if length >= 0x80:
            length_octets = length - 0x80
            length = int.from_bytes(content[pos : pos + length_octets], "big")
            pos = pos + length_octets
        if pos + length > len(content):
            raise ValueError("a field is longer than what holds it")
        fields.append((tag, content[pos : pos + length]))
        pos += length
    return fields


def _detect_openssh_format(content: bytes) -> str | None:
    """Check the OpenSSH layout: magic, cipher, KDF, KDF options, a count of 1 and the key pair."""

    def skip_strings(pos: int, count: int) -> int:
        for _ in range(count):
            pos += 4 + int.from_bytes(content[pos : pos + 4], "big")
        return pos

    pos = skip_strings(len(OPENSSH_MAGIC), 3)
    end = len(content) - (
        16 if AEAD_CIPHER_PATTERN.match(content, len(OPENSSH_MAGIC) + 4) else 0
    )
    is_valid = content[pos : pos + 4] == b"\0\0\0\1" and skip_strings(pos + 4, 2) == end
    return "openssh_key" if is_valid else None


def _detect_pgp_format(content: bytes) -> str | None:
    """Check that the first packet is a secret key: version, 4-byte timestamp, then algorithm."""
    (packet_type, key), *_ = _parse_pgp_packets(content)
    is_key = (
        packet_type == PGP_SECRET_KEY_TAG
        and key[0] in PGP_VERSIONS
        and key[5] in PGP_ALGORITHMS
    )
    return "pgp_key" if is_key else None


def _parse_pgp_packets(content: bytes) -> list[tuple[int, bytes]]:
    """Parse the entire input into (type, body) pairs, in the legacy or new packet format."""
    packets, pos = [], 0
    while pos < len(content):
        tag_octet = content[pos]
        first_length_octet = content[pos + 1]
        pos = pos + 1
        if tag_octet < 0x80:
            raise ValueError("this is not the head of a packet")
        packet_type = tag_octet >> 2 & 0x0F if tag_octet < 0xC0 else tag_octet & 0x3F
        if tag_octet < 0xC0:
            length_octets, bias = 1 << (tag_octet & 3), 0
        elif first_length_octet < 0xC0:
            length_octets, bias = 1, 0
        elif first_length_octet < 0xFF:
            length_octets, bias = 2, 0xC000 - 0xC0
        else:
            length_octets, bias = 5, 0xFF << 32
        length = int.from_bytes(content[pos : pos + length_octets], "big") - bias
        pos = pos + length_octets
        if pos + length > len(content):
            raise ValueError("a packet is longer than what holds it")
        packets.append((packet_type, content[pos : pos + length]))
        pos += length
    return packets
