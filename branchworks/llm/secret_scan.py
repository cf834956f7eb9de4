"""Secret scans that also look inside encoded text.

A text is searched as it is, with its URL and Unicode escapes replaced once, and with escapes replaced until none
are left. Each character keeps its place in the original text, so every finding is reported there. Base64 runs are
decoded, over line breaks too, and decompressed, and what they hold is searched to any depth, text or not. That
depends on the run alone: it is done once for equal runs and reported wherever one stands. Time grows with the
length of the text and of what it unpacks to, and unpacked content is never held whole unless packed data inside it
needs that.
"""

from __future__ import annotations

import base64
import bz2
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from hashlib import blake2b
from urllib.parse import unquote

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u(?:[0-9A-Fa-f]{4}|\{[0-9A-Fa-f]{1,6}\})|\\x[0-9A-Fa-f]{2}")
# All characters of an escape lie in one such stretch, however deep it is nested.
STRETCH = re.compile(r"[%\\][%\\xu{}0-9A-Fa-f]*")
LAST_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2}|\\u(?:[0-9A-Fa-f]{4}|\{[0-9A-Fa-f]{1,6}\})|\\x[0-9A-Fa-f]{2})\Z")
LONGEST_ESCAPE = len(r"\u{10ffff}")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
NEXT_LINE = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})")
URL_SAFE = str.maketrans("-_", "+/")
# ASCII characters in two or four bytes each, as in UTF-16 and UTF-32.
WIDE = [re.compile(p, re.DOTALL) for p in (rb"(?:[^\0]\0){8,}", rb"(?:\0[^\0]){8,}", rb"(?:[^\0]\0{3}){8,}", rb"(?:\0{3}[^\0]){8,}")]

UNPACKERS = {
    b"\x1f\x8b": lambda: zlib.decompressobj(47),
    b"\x78": lambda: zlib.decompressobj(47),
    b"BZh": bz2.BZ2Decompressor,
    b"\x28\xb5\x2f\xfd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
STEP = 64  # compressed bytes unpacked at once: they may become many thousand times as many
PART = 4_000_000  # unpacked bytes searched at once
OVERLAP = 65_536  # bytes searched again with the next part if there is no safe place to cut
INSIDE = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=.:%\\{}\"'- \t\r\n\0"
BREAKS = bytes(b if b in INSIDE else 1 for b in range(256))  # 1 for all that no secret, escape or run has inside

# Base64 of packed data, which can only be read from its start.
PACKED_STARTS = (b"H4sI", b"eA", b"eF", b"eJ", b"eN", b"Qlpo", b"KLUv")
PACKED = re.compile(rb"(?<![A-Za-z0-9+/_-])(?:" + b"|".join(PACKED_STARTS) + b")")
SPACES = re.compile(rb" {2,}")

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of each plainly visible secret."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _unpacked(data: bytes) -> Iterator[bytes]:
    """The content of gzip, zlib, bzip2 or zstandard data, piece by piece, as far as it can be read."""
    try:
        while new := next((new for start, new in UNPACKERS.items() if data.startswith(start)), None):
            unpacker, at = new(), 0
            while at < len(data) and not unpacker.eof:
                if isinstance(unpacker, bz2.BZ2Decompressor):  # the only one that makes gigabytes of a few bytes
                    yield unpacker.decompress(data[at : at + STEP], PART)
                    while not (unpacker.eof or unpacker.needs_input):
                        yield unpacker.decompress(b"", PART)
                else:
                    yield unpacker.decompress(data[at : at + STEP])
                at += STEP
            data = unpacker.unused_data + data[at:] if unpacker.eof else b""
    except (zlib.error, OSError, EOFError, zstandard.ZstdError):
        pass


def _holds_packed(part: bytes) -> bool:
    plain = part.replace(b"\0", b"")
    return any(start in plain for start in PACKED_STARTS) and bool(PACKED.search(plain))


def _again(part: bytes) -> bytes:
    """The end of a part, to search with the next one: from a line's start, or a whole number of base64 groups into a run."""
    at = len(part) - OVERLAP
    if line := part.find(b"\n", at) + 1:
        return part[line:]
    run = max(part.rfind(b, 0, at) for b in (b" ", b"\n", b"\t", b"\r", b"=", b":", b"'", b'"')) + 1
    return part[at - (at - run) % 4 :]


def _parts(data: bytes) -> Iterator[bytes]:
    """The data, then its unpacked content in parts.

    They end where nothing to find is cut. Where there is no such place, parts overlap, unless the content holds
    base64 of packed data: that is kept whole.
    """
    yield data
    held, size, full = [], 0, PART
    for piece in _unpacked(data):
        held.append(piece)
        size += len(piece)
        if size < full:
            continue
        if cut := piece.translate(BREAKS).rfind(b"\1") + 1:
            yield b"".join([*held[:-1], piece[:cut]])
            held, size, full = [piece[cut:]], len(piece) - cut, PART
            continue
        part = b"".join(held)
        part = SPACES.sub(b" ", part) if b"  " in part else part  # only kinds are told inside, and any number of spaces is as good as one
        if len(part) >= 2 * OVERLAP and not _holds_packed(part):
            yield part
            part = _again(part)
        held, size, full = [part], len(part), max(PART, 2 * len(part))  # what is kept is looked through again at twice its size
    if size:
        yield b"".join(held)


def _texts(data: bytes) -> Iterator[str]:
    """All that can be read in the data. Secrets are ASCII, so one character a byte will do for the rest."""
    for part in _parts(data):
        yield part.decode("latin-1")
        if b"\0" in part:
            yield from (run.replace(b"\0", b"").decode("latin-1") for wide in WIDE for run in wide.findall(part))


def _from_base64(run: str) -> bytes:
    """What a base64 run stands for; a last character that is too few for a byte is left out."""
    run = run.rstrip("=").translate(URL_SAFE)
    run = run[: len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _is_text(data: bytes) -> bool:
    try:
        return bool(data.decode())
    except UnicodeDecodeError:
        return False


def _unescape(escape: str) -> str:
    if escape[0] == "%":
        return unquote(escape, errors="replace")
    code = int(escape[2:].strip("{}"), 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else escape


def _undone_once(escapes: str) -> tuple[str, np.ndarray, np.ndarray]:
    new = _unescape(escapes)
    return new, np.zeros(len(new), int), np.full(len(new), len(escapes))


def _undone(stretch: str) -> tuple[str, array, array]:
    """The stretch without escapes. Each is replaced once it is complete, which may complete another one."""
    chars, starts, ends = [], array("q"), array("q")
    for i, char in enumerate(stretch):
        chars.append(char)
        starts.append(i)
        ends.append(i + 1)
        while (m := LAST_ESCAPE.search("".join(chars[-LONGEST_ESCAPE:]))) and (new := _unescape(m[0])) != m[0]:
            first = len(chars) - len(m[0])
            chars[first:] = [new]
            del starts[first + 1 :], ends[first:]
            ends.append(i + 1)
    return "".join(chars), starts, ends


def _replaced(text: str, pattern: re.Pattern, undo: Callable) -> tuple[str, np.ndarray, np.ndarray]:
    """The text with each match undone, and the start and end in ``text`` of each of its characters."""
    parts, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(text):
        new, a, b = undo(m[0])
        plain = np.arange(at, m.start())
        parts += [text[at : m.start()], new]
        starts += [plain, np.asarray(a) + m.start()]
        ends += [plain + 1, np.asarray(b) + m.start()]
        at = m.end()
    plain = np.arange(at, len(text))
    return "".join([*parts, text[at:]]), np.concatenate([*starts, plain]), np.concatenate([*ends, plain + 1])


def _has_escapes(text: str) -> bool:
    return ("%" in text or "\\" in text) and bool(ESCAPES.search(text))


def _unescaped(text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """The text with its escapes replaced once and, if that leaves or makes others, until none are left."""
    if _has_escapes(text):
        once = _replaced(text, ESCAPES, _undone_once)
        yield once
        if _has_escapes(once[0]):
            yield _replaced(text, STRETCH, _undone)


def _runs(text: str) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, content) of each base64 run: of each line by itself, and of lines of one width together."""
    joined = 0
    for m in BASE64.finditer(text):
        yield m.start(), m.end(), _from_base64(m[0])
        lines, end, width = [m[0]], m.end(), len(m[0])
        if m.start() < joined or width % 4:
            continue
        while len(lines[-1]) == width and lines[-1][-1] != "=" and (line := NEXT_LINE.match(text, end)) and len(line[1]) <= width:
            # A word below encoded text is no part of it: with it, the content would be no text any more. Below
            # other content a word can't be told from a last line, and counts as one.
            if len(line[1]) < width and _is_text(_from_base64("".join(lines))) and not _is_text(_from_base64("".join([*lines, line[1]]))):
                break
            lines.append(line[1])
            end = line.end()
        if len(lines) > 1:
            joined = end
            yield m.start(), end, _from_base64("".join(lines))


def _kinds_inside(content: bytes) -> set[int]:
    """The kinds of all secrets in the content of a base64 run and in everything encoded in it."""
    kinds, seen = set(), set()

    def hidden(text: str) -> Iterator[bytes]:
        for layer in (text, *(plain for plain, _, _ in _unescaped(text))):
            kinds.update(kind for _, kind, _ in find_secrets(layer))
            yield from (inner for _, _, inner in _runs(layer))

    work = [iter([content])]  # what is left to search at each depth
    while work and len(kinds) < len(KINDS):
        found = next(work[-1], None)
        if found is None:
            work.pop()
            continue
        text = isinstance(found, str)
        key = text, blake2b(found.encode("latin-1") if text else found, digest_size=16).digest()
        if key not in seen:
            seen.add(key)
            work.append(hidden(found) if text else _texts(found))
    return kinds


def scan_text(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Secrets visible in ``text``, and those together with what its hidden layers hold."""
    visible = find_secrets(text)
    found, runs = set(visible), {(a, content): b for a, b, content in _runs(text)}
    for layer, starts, ends in _unescaped(text):
        found.update((int(starts[a]), kind, int(ends[b - 1])) for a, kind, b in find_secrets(layer))
        runs.update({(int(starts[a]), content): int(ends[b - 1]) for a, b, content in _runs(layer)})
    kinds = {content: _kinds_inside(content) for content in {content for _, content in runs}}
    found.update((start, kind, end) for (start, content), end in runs.items() for kind in kinds[content])
    return visible, sorted(found)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Per document row: ``doc_id``, ``visible`` and ``spans``, sorted by start, then kind.

    Spans count code points and end exclusively; ``spans`` holds the visible secrets and those inside
    encoded layers. Whole texts are searched; a null text counts as empty, repeated rows are searched
    each, and columns besides ``doc_id`` and ``text`` are ignored.
    """

    def spans(found: list[tuple[int, int, int]]) -> list[dict]:
        return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [scan_text(text or "") for text in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "visible": [spans(v) for v, _ in found], "spans": [spans(s) for _, s in found]})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, f"doc_id long, visible {SPANS}, spans {SPANS}")


def redact(text: str | None, spans: list[tuple[int, int]], mask: str = "[secret]") -> str | None:
    """The text with each stretch that spans cover replaced by ``mask``."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: visible secrets of each kind, a digest of them, and all spans as text."""
    kinds = F.transform("visible", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return scan_secrets(documents).select(
        "doc_id", *counts, F.sha2(as_text(F.col("visible")), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans")
    )


@F.pandas_udf(StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """Texts with every secret masked, those inside encoded text by their whole encoded stretch."""
    return texts.map(lambda text: redact(text, [(start, end) for start, _, end in scan_text(text or "")[1]]))
