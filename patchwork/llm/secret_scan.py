"""Secret scans that look through encodings.

A work list starts with the text itself. Each layer is searched for secrets, and every
run of URL or Unicode escapes, Base64 token or compressed block in it is unwrapped and
put on the list, until nothing new comes out; a layer met before at the same place is not
searched again. Layers are unwrapped one at a time, so memory does not grow with their number.
Escapes are resolved level by level; where they are nested deeper than `LEVELS`, all that remain
are resolved in one pass, so that time does not grow with their depth.
Each character of a layer knows which characters of the text it came from, so a secret
is reported where it stands in the text, however deep it was wrapped.
"""

from __future__ import annotations

import binascii
import hashlib
import re
import zlib
from collections.abc import Generator, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
LONG_TOKEN = re.compile(r"(?:^|\s)\S{16}")
# A token with escapes, and the name before it where it is the value of an assignment.
ESCAPED = re.compile(
    r"(?<!\S)(?:\S*[:=]\x20+|\S+\x20+[:=]\x20*)?\S*(?:%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})\S*"
)
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
# A Base64 token, which may go on over lines, and the lines in it.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+=*")
GZIP = re.compile(rb"\x1f\x8b\x08")
# Where zlib data may start in Base64: at the start or after what may part it from a name.
ZLIB = re.compile(r"(?:^|(?<=[/+\n]))e[A-P]")
UTF16 = re.compile(rb"[\x01-\x7f](?:\x00[\x01-\x7f]){7,}")
# Bytes that would count as spaces when read as characters, though they are parts of letters.
NO_SPACES = bytes(255 if b in (0x85, 0xA0) else b for b in range(256))
# Compressed data is unpacked in steps of so many bytes, each a layer of its own.
STEP = 1 << 20
# Levels of escapes within each other that are searched one by one.
LEVELS = 8
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")


class Layer(NamedTuple):
    """`spans[i]`: start and end in the original text of character i. A layer whose
    characters cannot be told apart there has one span for all. `level`: how many levels of
    escapes in a row were resolved to get it."""

    text: str
    spans: list[tuple[int, int]]
    level: int = 0

    def place(self, start: int, end: int) -> tuple[int, int]:
        if len(self.spans) != len(self.text):
            return self.spans[0]
        return self.spans[start][0], self.spans[end - 1][1]


def secrets_in(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, end and kind (its number in `KINDS`) of the secrets that stand in a text."""
    if any(k in text.lower() for k in KEYWORDS):
        for m in ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 8:
                yield m.start(), m.end(), 0
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            yield m.start(), m.end(), 1
    if LONG_TOKEN.search(text):
        for m in HEX.finditer(text):
            yield m.start(), m.end(), 2


def _escape_at_end(chars: list[str]) -> int:
    """Length of the escape that the characters end with, or 0."""
    for size, mark in ((3, "%"), (4, "\\x"), (6, "\\u")):
        digits = size - len(mark)
        if len(chars) >= size and "".join(chars[-size:-digits]) == mark and HEX_DIGITS.issuperset(chars[-digits:]):
            return size
    return 0


def _unescape_fully(token: str, spans: list[tuple[int, int]], level: int) -> Layer:
    """All levels of escapes resolved, each as soon as it is complete. Bytes beyond ASCII count
    as a character each."""
    chars, where = [], []
    for c, span in zip(token, spans, strict=True):
        chars.append(c)
        where.append(span)
        while chars[-1] in HEX_DIGITS and (size := _escape_at_end(chars)):
            code = int("".join(chars[2 - size if size > 3 else -2 :]), 16)
            whole = (where[-size][0], where[-1][1])
            del chars[-size:], where[-size:]
            chars.append("\ufffd" if 0xD800 <= code < 0xE000 else chr(code))
            where.append(whole)
    return Layer("".join(chars), where, level)


def _unescape(token: str, spans: list[tuple[int, int]], level: int = 1) -> Layer:
    """One level of escapes resolved. Characters that took several bytes share a span."""
    out, at, where = [], 0, []
    for m in ESCAPES.finditer(token):
        run, step = m.group(), 6 if m.group()[:2] == "\\u" else 3 if m.group()[0] == "%" else 4
        codes = [int(run[i + step - (4 if step == 6 else 2) : i + step], 16) for i in range(0, len(run), step)]
        if step == 6:
            got = b"".join(c.to_bytes(2, "big") for c in codes).decode("utf-16-be", "replace")
        else:
            got = bytes(codes).decode("utf-8", "replace")
        whole = (spans[m.start()][0], spans[m.end() - 1][1])
        each = [(spans[m.start() + i][0], spans[m.start() + i + step - 1][1]) for i in range(0, len(run), step)]
        out += [token[at : m.start()], got]
        where += spans[at : m.start()] + (each if len(each) == len(got) else [whole] * len(got))
        at = m.end()
    return Layer("".join([*out, token[at:]]), where + spans[at:], level)


def _unpack(data: memoryview) -> Generator[bytes, None, int]:
    """Contents of the gzip or zlib data at the start, in steps that overlap by 4 KB, as far as
    it is sound. Returns how many bytes it took, 0 if it is broken."""
    stream, kept, rest = zlib.decompressobj(47), b"", data
    try:
        while rest and not stream.eof:
            new = stream.decompress(rest, STEP)
            rest = stream.unconsumed_tail
            yield kept + new
            kept = new[-4096:]
    except zlib.error:
        return 0
    return len(data) - len(stream.unused_data)


def _members(data: bytes) -> Iterator[bytes]:
    """Contents of all gzip data, wherever it starts."""
    at = 0
    while m := GZIP.search(data, at):
        at = max(m.end(), m.start() + (yield from _unpack(memoryview(data)[m.start() :])))


def _decode(body: str) -> bytes:
    body = body[: len(body) - (len(body) % 4 == 1)]
    return binascii.a2b_base64(body + "=" * (-len(body) % 4))


def _readings(data: bytes, spans: list[tuple[int, int]]) -> Iterator[Layer]:
    """Bytes as text: one character each, and the parts in UTF-16. `spans` has one for each
    byte or one for all."""
    yield Layer(data.translate(NO_SPACES).decode("latin-1"), spans)
    for m in UTF16.finditer(data):
        yield Layer(m.group()[::2].decode("ascii"), spans[m.start() : m.end() : 2] if len(spans) == len(data) else spans)


def _from_base64(lines: list[str], places: list[tuple[int, int]]) -> Iterator[Layer]:
    """What a Base64 token of some lines holds. As a name may be glued to its front, it is
    read from each of its first four characters on. What is found in text is placed in the
    lines that hold it, what was compressed in the whole token."""
    body = "".join(lines).translate(str.maketrans("-_", "+/"))
    whole = [(places[0][0], places[-1][1])]
    line = [i for i, x in enumerate(lines) for _ in x] if len(lines) > 1 else []
    for skip in range(4):
        data = _decode(body[skip:])
        spans = whole
        if line:
            ends = ((line[skip + i * 4 // 3], line[skip + (i * 8 + 7) // 6]) for i in range(len(data)))
            spans = [places[a] if a == b else (places[a][0], places[b][1]) for a, b in ends]
        yield from _readings(data, spans)
        for part in _members(data):
            yield from _readings(part, whole)
    text, at, ends_before = "\n".join(lines).translate(str.maketrans("-_", "//")), 0, 0
    for m in ZLIB.finditer(text):
        ends_before += text.count("\n", at, m.start())
        at = m.start()
        start = at - ends_before
        # A short piece tells whether it is such data at all.
        if next(_unpack(memoryview(_decode(body[start : start + 400]))), None) is not None:
            for part in _unpack(memoryview(_decode(body[start:]))):
                yield from _readings(part, whole)


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The layers directly inside a layer."""
    text, spans, level = layer

    def origin(start: int, end: int) -> list[tuple[int, int]]:
        if spans:
            return spans[start:end] if len(spans) == len(text) else spans * (end - start)
        return [(i, i + 1) for i in range(start, end)]

    if "%" in text or "\\" in text:
        for m in ESCAPED.finditer(text):
            resolve = _unescape if level < LEVELS else _unescape_fully
            yield resolve(m.group(), origin(*m.span()), level + 1)
    if LONG_TOKEN.search(text) or spans:
        for m in BASE64.finditer(text):
            lines = list(BASE64_LINE.finditer(text, *m.span()))
            places = [(origin(x.start(), x.start() + 1)[0][0], origin(x.end() - 1, x.end())[0][1]) for x in lines]
            yield from _from_base64([x.group().rstrip("=") for x in lines], places)


def scan(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Secrets (start, end, kind) that stand in the text as it is, and all secrets, those
    inside encoded layers included. Both sorted; nothing for null."""
    text = text or ""
    plain = sorted(secrets_in(text), key=lambda s: (s[0], s[2], s[1]))
    found, seen, todo = set(plain), set(), [unwrap(Layer(text, []))]
    while todo:
        layer = next(todo[-1], None)
        if layer is None:
            todo.pop()
        elif layer.text:
            met = (layer.place(0, len(layer.text)), hashlib.blake2b(layer.text.encode(), digest_size=16).digest())
            if met not in seen:
                seen.add(met)
                found |= {(*layer.place(s, e), kind) for s, e, kind in secrets_in(layer.text)}
                todo.append(unwrap(layer))
    return plain, sorted(found, key=lambda s: (s[0], s[2], s[1]))


SPAN = "array<struct<start:int, end:int, kind:string>>"


def find_secrets(text: Column) -> Column:
    """Struct of `plain` and `all`, arrays of secrets with start, end (exclusive) and kind."""

    def rows(spans):
        return [{"start": s, "end": e, "kind": KINDS[k]} for s, e, k in spans]

    @F.pandas_udf(f"plain {SPAN}, all {SPAN}")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [scan(t) for t in texts]
            yield pd.DataFrame({"plain": [rows(p) for p, _ in found], "all": [rows(a) for _, a in found]})

    return run(text)
