"""Secrets in texts: patterned findings, and candidates confirmed by decoding what they hold."""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.words import map_batches, utf8

#: Kinds of findings; those at the same place are listed in this order.
PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("signed_token", "private_key")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
#: A line break inside a key, also written out as in JSON, and what indents or quotes the next line.
_BREAK = r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t>|#*]*"
#: Encoded bytes that may hold keys: base64 or hex digits, which go on in the next line after 64 or more.
_ENCODED = re.compile(rf"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{{40,}}+(?:(?<=[A-Za-z0-9+/]{{64}}){_BREAK}[A-Za-z0-9+/]++)*+={{0,2}}")
_LINE_BREAK = re.compile(_BREAK)
#: A private key as text, which may be encoded once more as a whole.
_KEY_TEXT = re.compile(rb"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*+)-----END [A-Z ]*PRIVATE KEY-----\s*")
_HEX_DIGITS = re.compile(r"[0-9A-Fa-f]{40,}")
#: The fewest encoded characters of a key.
_LEAST_ENCODED = 40
#: More values than any private key holds side by side.
_MOST_VALUES = 12

_SEQUENCE, _INTEGER, _OCTETS = 0x30, 0x02, 0x04
_OPENSSH = b"openssh-key-v1\0"


def _json_object(part: str) -> dict | None:
    try:
        found = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def is_signed_token(header: str, payload: str) -> bool:
    """Whether the parts are a token header that names its algorithm and a JSON object."""
    found = _json_object(header)
    return found is not None and isinstance(found.get("alg"), str) and _json_object(payload) is not None


def _element(data: memoryview, at: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the value at ``at`` in distinguished encoding; None if it doesn't fit."""
    if at + 2 > len(data):
        return None
    length, start = data[at + 1], at + 2
    if length & 0x80:
        width = length & 0x7F
        length, start = int.from_bytes(data[start : start + width]), start + width
        if not 1 <= width <= 4:
            return None
    return (data[at], start, start + length) if start + length <= len(data) else None


def private_key_size(data: memoryview) -> int:
    """How many of the first bytes are a private key: nested lengths that fit, around a version and a key."""
    if data[: len(_OPENSSH)] == _OPENSSH:
        return _openssh_size(data)
    outer = _element(data, 0)
    if outer is None or outer[0] != _SEQUENCE:
        return 0
    tags, at = [], outer[1]
    while at < outer[2]:
        inner = _element(data, at)
        if inner is None or inner[2] > outer[2] or len(tags) == _MOST_VALUES:
            return 0
        if not tags and (inner[0] != _INTEGER or inner[2] - inner[1] != 1 or data[inner[1]] > 1):
            return 0
        tags.append(inner[0])
        at = inner[2]
    numbers_only = len(tags) >= 6 and set(tags) <= {_INTEGER, _SEQUENCE}
    return outer[2] if numbers_only or tags[1:3] == [_SEQUENCE, _OCTETS] or tags[1:2] == [_OCTETS] else 0


def _openssh_size(data: memoryview) -> int:
    """The size of a key in OpenSSH's format: three strings, the number of public keys, those, and the private part.

    All of ``data`` if its end is missing; 0 if not even the first string fits.
    """
    at, left = len(_OPENSSH), 3
    counted = False
    while left:
        size = int.from_bytes(data[at : at + 4])
        if at == len(_OPENSSH) and not 0 < size <= len(data) - at - 4:
            return 0
        at, left = at + 4 + size, left - 1
        if not left and not counted:
            left, counted = int.from_bytes(data[at : at + 4]) + 1, True
            at += 4
        if at >= len(data):
            return len(data)
    return at


def _may_open_key(head: memoryview) -> bool:
    """Whether a key can begin with these 12 bytes: a sequence that begins with a number, or OpenSSH's mark."""
    if len(head) < 12 or head[0] != _SEQUENCE:
        return head[:12] == _OPENSSH[:12]
    return head[2 + (head[1] & 0x7F if head[1] & 0x80 else 0) :][:1] == bytes([_INTEGER])


class _Decoded:
    """The bytes that a run of base64 or hex digits stands for from any digit on, each decoded once."""

    def __init__(self, packed: str):
        self.packed = packed
        self.hex_runs = [m.span() for m in _HEX_DIGITS.finditer(packed)]
        self.hex_starts = [start for start, _ in self.hex_runs]
        self.known: dict[tuple[int, int], memoryview] = {}

    def base64(self, offset: int) -> memoryview:
        first = offset % 4
        if (0, first) not in self.known:
            whole = self.packed[first : len(self.packed) - ((len(self.packed) - first) % 4 == 1)]
            self.known[0, first] = memoryview(base64.b64decode(whole + "=" * (-len(whole) % 4)))
        return self.known[0, first][(offset - first) // 4 * 3 :]

    def hex(self, offset: int) -> memoryview:
        at = bisect_right(self.hex_starts, offset) - 1
        if at < 0 or offset >= self.hex_runs[at][1]:
            return memoryview(b"")
        start, end = self.hex_runs[at]
        first = start + (offset - start) % 2
        if (1, first) not in self.known:
            self.known[1, first] = memoryview(bytes.fromhex(self.packed[first : end - (end - first) % 2]))
        return self.known[1, first][(offset - first) // 2 :]


def _size_of_key(data: memoryview) -> int:
    """How many of the first bytes are a private key, as it is or as text; 0 if they aren't."""
    if _may_open_key(data[:12]):
        return private_key_size(data)
    written_out = _KEY_TEXT.match(data) if data[:11] == b"-----BEGIN " else None
    return written_out.end() if written_out and find_private_keys(bytes(written_out[1]).decode()) else 0


def _keys_in(encoded: str) -> list[tuple[int, int]]:
    """(start, end) of the private keys in lines of base64 or hex digits.

    A key begins a line.  Its own lengths tell where it ends, so text that follows it does no harm.
    """
    breaks = [m.span() for m in _LINE_BREAK.finditer(encoded)]
    digits = len(encoded.rstrip("="))
    lines = list(zip([0, *(end for _, end in breaks)], [*(start for start, _ in breaks), digits], strict=True))
    offsets = list(accumulate((end - start for start, end in lines), initial=0))
    decoded = _Decoded("".join(encoded[start:end] for start, end in lines))
    found, done = [], 0
    for (start, _), offset in zip(lines, offsets, strict=False):
        for decode, bits in ((decoded.hex, 4), (decoded.base64, 6)):
            used = -(-8 * _size_of_key(decode(offset)) // bits) if offset >= done else 0
            if used >= _LEAST_ENCODED:
                done = offset + used
                last = bisect_left(offsets, done) - 1
                end = lines[last][0] + done - offsets[last]
                found.append((start, end if end < digits else len(encoded)))
    return found


def find_private_keys(text: str) -> list[tuple[int, int]]:
    """(start, end) of the private keys in a text, in base64 or hex.

    Their lines may be indented, quoted or joined by written-out line breaks, and a key with its first and
    last line may be encoded once more.  The time grows with the length of the text, whatever it holds.
    """
    found = []
    for m in _ENCODED.finditer(text):
        # The n of a written-out line break isn't part of the key after it.
        start = m.start() + (m[0][0] == "n" and text[max(m.start() - 1, 0)] == "\\")
        found += [(start + a, start + b) for a, b in _keys_in(text[start : m.end()])]
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, in code points with the end exclusive, by start and kind.

    Patterned findings are an assignment of eight or more characters to a name like ``password``, an
    access key id and a run of 32 or more hex digits.  Signed tokens and private keys are reported only
    if their decoded contents have the structure of one.
    """
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("signed_token", *m.span()) for m in _SIGNED_TOKEN.finditer(text) if is_signed_token(m[1], m[2])]
    found += [("private_key", *span) for span in find_private_keys(text)]
    order = {kind: i for i, kind in enumerate(PATTERN_KINDS + CONFIRMED_KINDS)}
    return sorted(found, key=lambda span: (span[1], order[span[0]], span[2]))


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) per row of ``docs``: its findings as an array of (kind, start, end).

    A null text counts as empty; texts without findings get an empty array.  Repeated rows stay repeated.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.decode())] for t in utf8(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "secrets"])

    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    return map_batches(docs.select("doc_id", "text"), run, schema)


def span_list(spans):
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
