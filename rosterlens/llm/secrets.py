"""Finding secrets in texts, also inside encoded parts.

A text is scanned as it stands. Then every part of it that looks encoded is
unwrapped into a layer of its own: percent-encoded and Unicode-escaped runs,
base64, and data compressed by gzip or zlib. Layers wait in a worklist; each is
scanned and searched for further encoded parts until nothing new appears. A
layer already seen at the same place is not opened again, so encodings that
lead back to themselves end. What is found inside a layer is reported at the place in the
original text that it was decoded from.

Compressed data is inflated bit by bit and searched in overlapping windows, so
that it takes little memory however long the text inside is. Compressed data
inside of that text is found if, as written there, it fits into a window.

Kinds of secrets, with the code points they span:

* ``assign``  a password, secret, token or API key with a value of 6 or more characters
* ``access``  access keys: ``AKIA`` and capitals or digits, 20 or more characters
* ``hex``     24 or more lower-case hexadecimal digits
"""

from __future__ import annotations

import re
import sys
import zlib
from base64 import b64decode
from bisect import bisect_right
from codecs import getincrementaldecoder
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from operator import itemgetter
from urllib.parse import unquote_to_bytes

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UTF8 = getincrementaldecoder("utf-8")
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Characters written as escapes, in runs, and base64 long enough to hide a secret.
ESCAPED = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
# It may go on over lines that hold nothing else; BREAK is what lies between those.
BREAK = re.compile(r"[ \t]*+\r?\n[ \t]*+|(?:\\r)?\\n")
BASE64 = re.compile(
    rf"""[A-Za-z0-9+/_-]{{16,}}+(?:(?:{BREAK.pattern})[A-Za-z0-9+/_-]++(?=={{0,2}}[ \t]*+(?:\Z|[]\r\n\\"'`<,;)}}])))*+={{0,2}}"""
)
# Where base64 may begin inside a run, as in a URL path; and where compressed data does.
INSIDE = re.compile(r"[+/](?=[A-Za-z0-9])")
BASE64_PACKED = re.compile(r"H4s|e(?:AE|F[4-7]|J[w-z]|N[o-r])")
NOISE = re.compile("[\0-\x08\x0e-\x1f\x7f\ufffd]")

# The first bytes of gzip and zlib data, as they are and as URLs and string literals write them.
PACKED = re.compile(rb"\x1f\x8b|x[\x01\x5e\x9c\xda]")
ESCAPED_PACKED = re.compile(
    r"""(?i:%1f%8b|(?:%78|x)%(?:01|5e|9c|da)|\\(?:x|u00)1f\\(?:x|u00)8b"""
    r"""|(?:\\x78|\\u0078|x)\\(?:x|u00)(?:01|5e|9c|da))|(?<=["'])x\^"""
)
URL_BYTE = re.compile(r"%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~!*'()/+-]")
URL_RUN = re.compile(f"(?:{URL_BYTE.pattern})+")
STRING_BYTE = re.compile(r"""\\(?:x|u00)([0-9A-Fa-f]{2})|\\[abfnrtv0'"\\/]|[^\\\n\u0100-\U0010ffff]""")
STRING_RUN = re.compile(f"(?:{STRING_BYTE.pattern})+")
# A literal ends at the quote that it began with.
STRING_RUNS = {quote: re.compile(f"(?:{STRING_BYTE.pattern.replace('[^', '[^' + quote)})+") for quote in "\"'"}
SHORT = {"\\" + name: code for name, code in zip("abtnvfr0", [*range(7, 14), 0], strict=True)}

# Characters of inflated text that are searched at a time, and how many of them at least twice.
WINDOW = 1 << 22
OVERLAP = 1 << 16
BLANKS = re.compile(r"\x20{256,}")
BASE64_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"

Span = tuple[int, int, int]  # start, index of the kind, end


class Layer:
    """A decoded text and where its parts lie in the layer it was decoded from.

    ``parts`` has, for each stretch, where it begins here, where it begins and
    ends in the outer layer, and how many characters there make one here; 0 if
    that varies, so that only the stretch as a whole can be placed.
    """

    def __init__(self, text: str, parts: list[tuple[int, int, int, int]], outer: Layer | None = None):
        self.text, self.parts, self.outer = text, parts, outer

    def place(self, start: int, end: int) -> tuple[int, int]:
        """The part of the original text that ``start`` to ``end`` comes from."""
        if self.outer is None:
            return start, end
        here, there, _, width = self.parts[bisect_right(self.parts, start, key=itemgetter(0)) - 1]
        begin = there + (start - here) * width
        here, there, stop, width = self.parts[bisect_right(self.parts, end - 1, key=itemgetter(0)) - 1]
        return self.outer.place(begin, there + (end - here) * width if width else stop)


def scan(text: str) -> list[Span]:
    """The secrets of one layer, leftmost and non-overlapping for each kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _inflated(pieces: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
    """What gzip or zlib packed, as far as it can be read, piece by piece, and how many bytes were used up to there.

    Damaged data counts as used to its end.
    """
    inflater, used, held = zlib.decompressobj(47), 0, b""
    try:
        for piece in pieces:
            for at in range(0, len(piece), 512):  # each gives at most 1032 times as much
                held += piece[at : at + 512]
                while held:
                    if inflater.eof:  # a gzip file may have several members
                        if len(held) < 2:
                            break
                        if held[:2] != b"\x1f\x8b":
                            return
                        inflater = zlib.decompressobj(47)
                    plain = inflater.decompress(held)
                    used += len(held) - len(inflater.unused_data)
                    held = inflater.unused_data
                    yield plain, used
    except zlib.error:
        yield b"", sys.maxsize


def _packed_size(data: bytes) -> int:
    """How many bytes of ``data`` are compressed data; 0 if nothing can be read."""
    readable, used = False, 0
    for plain, used in _inflated([data]):
        readable = readable or bool(plain)
    return min(used, len(data)) if readable else 0


def _next_start(text: str) -> int:
    """Where the window after ``text`` begins: at a line, a word, or four letters of a long base64 run."""
    last = len(text) - OVERLAP
    line = text.rfind("\n", last - OVERLAP, last)
    if line >= 0:
        return line + 1
    run = len(text[:last].rstrip(BASE64_LETTERS))
    return run if run > last - OVERLAP else last - (last - run) % 4


def _windows(pieces: Iterable[bytes]) -> Iterator[str]:
    """The text of ``pieces`` in overlapping windows, long runs of blanks shortened."""
    decoder, held, length = UTF8("replace"), [], 0
    for piece in pieces:
        held.append(decoder.decode(piece))
        length += len(held[-1])
        if length > WINDOW:
            text = BLANKS.sub(" " * 256, "".join(held))
            if len(text) > WINDOW // 2:
                yield text
                text = text[_next_start(text) :]
            held, length = [text], len(text)
    yield BLANKS.sub(" " * 256, "".join([*held, decoder.decode(b"", True)]))


def _packed_texts(data: bytes) -> Iterator[str]:
    """The text of compressed data, and of what that holds for as long as it is compressed again."""
    seen, depth, head = set(), 0, data[:2]
    while not depth or PACKED.match(head):
        depth, head, digest = depth + 1, b"", xxhash.xxh3_128()
        pieces = [data]
        for _ in range(depth):
            pieces = map(itemgetter(0), _inflated(pieces))

        def noted(pieces: Iterable[bytes] = pieces, digest: xxhash.xxh3_128 = digest) -> Iterator[bytes]:
            nonlocal head
            for piece in pieces:
                head = (head + piece[:2])[:2]
                digest.update(piece)
                yield piece

        yield from _windows(noted())
        if digest.digest() in seen:
            break  # data that inflates to itself
        seen.add(digest.digest())


def _unpacked(text: str) -> Iterator[tuple[str, int, int]]:
    """Texts of compressed data that is written with escapes, and where each begins and ends.

    Such data has plain characters between its escapes, for bytes that need none.
    """
    end = 0
    for m in ESCAPED_PACKED.finditer(text):
        start = m.start()
        if start < end:
            continue
        for stop in (start + 1024, len(text)):  # most of what only looks compressed ends soon
            if "%" in m[0]:
                one, run = URL_BYTE, URL_RUN.match(text, start, stop)[0]
                data = unquote_to_bytes(run.replace("+", " "))
            else:
                one, run = STRING_BYTE, STRING_RUNS.get(text[start - 1 : start], STRING_RUN).match(text, start, stop)[0]
                data = bytes(int(c[1], 16) if c[1] else SHORT.get(c[0], ord(c[0][-1])) for c in one.finditer(run))
            used = _packed_size(data)
            if not used:
                break
        if used:
            end = start + next(islice(one.finditer(run), used - 1, None)).end()
            for layer in _packed_texts(data):
                yield layer, start, end


def _base64_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Where the lines of each base64 run begin and end: all of one width, the last one perhaps shorter."""
    for m in BASE64.finditer(text):
        breaks = [at for gap in BREAK.finditer(text, *m.span()) for at in gap.span()]
        # Between written-out line ends, the first letter belongs to such an escape.
        escape = bool(breaks) and text[m.start() - 1 : m.start()] == "\\"
        ends, run = iter([m.start() + escape, *breaks, m.end()]), []
        for start, end in zip(ends, ends, strict=True):
            if run and not end - start <= run[0][1] - run[0][0] == run[-1][1] - run[-1][0]:
                yield run
                run = []
            run.append((start, end))
        yield run


def _bytes(run: str) -> bytes:
    run = run[: len(run) - (len(run) % 4 == 1)]
    return b64decode(run + "=" * (-len(run) % 4))


def _from_base64(text: str, lines: list[tuple[int, int]]) -> Iterator[tuple[str, list[tuple[int, int, int, int]]]]:
    """Texts that a base64 run hides, with their parts.

    The run may begin with other characters, such as the folders of a URL. So it
    is decoded from the first place of each offset in groups of four at which base64 may
    begin. A secret counts from the last such place that only clean text follows.
    """
    run = "".join([text[start:end] for start, end in lines]).rstrip("=").replace("-", "+").replace("_", "/")
    begins = [0, *accumulate(end - start for start, end in lines[:-1])]
    heads = set(begins)

    def place(at: int) -> tuple[int, int]:
        line = bisect_right(begins, at) - 1
        return lines[line][0] + at - begins[line], lines[line][1]

    starts = {*begins, *[m.end() for m in INSIDE.finditer(run)]}
    if text[lines[0][0] - 1 : lines[0][0]] == "\\":
        starts.add(1)  # after the letter of an escape
    for turn in {start % 4 for start in starts}:
        own = {start for start in starts if start % 4 == turn}
        first = origin = min(own)
        data, decoder = _bytes(run[first:]), UTF8("replace")
        cuts = sorted({*own, *[begin for begin in begins if begin > first]})
        pieces, parts, length, clean = [], [], 0, True
        for cut, end in zip(cuts, [*cuts[1:], len(run)], strict=True):
            if cut in own and not clean:
                origin, clean = cut, True
            start, stop = place(cut)
            if cut == origin or cut in heads:
                parts.append((length, start, stop, 0))
            piece = decoder.decode(data[(cut - first) * 3 // 4 : (end - first) * 3 // 4], end == len(run))
            clean = clean and not NOISE.search(piece)
            pieces.append(piece)
            length += len(piece)
        if length:
            yield "".join(pieces), parts
    for m in BASE64_PACKED.finditer(run):
        if _packed_size(_bytes(run[m.start() : m.start() + 684])):
            for plain in _packed_texts(_bytes(run[m.start() :])):
                yield plain, [(0, place(m.start())[0], lines[-1][1], 0)]


def _unescaped(run: str) -> str:
    """The text of a run of escapes."""
    if run[0] == "%":
        return unquote_to_bytes(run).decode(errors="replace")
    codes = [int(code, 16) for code in run[2:].split(run[:2])]
    return "".join(map(chr, codes)).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layers that a text's encoded parts hide."""
    text, at = layer.text, 0
    if "%" in text or "\\" in text:
        pieces, parts, length = [], [], 0
        for m in ESCAPED.finditer(text):
            plain = _unescaped(m[0])
            parts.append((length, at, m.start(), 1))
            length += m.start() - at
            width, rest = divmod(m.end() - m.start(), len(plain) or 1)
            one_each = not rest and width == {"%": 3, "\\x": 4, "\\u": 6}[m[0][: 1 + (m[0][0] != "%")]]
            parts.append((length, m.start(), m.end(), width if one_each else 0))
            pieces += [text[at : m.start()], plain]
            length, at = length + len(plain), m.end()
        if pieces:
            parts.append((length, at, len(text), 1))
            yield Layer("".join([*pieces, text[at:]]), parts, layer)
        for plain, start, end in _unpacked(text):
            yield Layer(plain, [(0, start, end, 0)], layer)
    for lines in _base64_runs(text):
        if lines[0][1] - lines[0][0] >= 16:
            for plain, parts in _from_base64(text, lines):
                yield Layer(plain, parts, layer)


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets of the text as it stands, and those with all found in its layers; both in order."""
    base = sorted(scan(text))
    # The worklist holds layers still to come, so that only those around the present one are in memory.
    spans, seen, waiting = set(base), set(), [iter([Layer(text, [])])]
    while waiting:
        layer = next(waiting[-1], None)
        if layer is None:
            waiting.pop()
            continue
        if layer.outer:
            for start, kind, end in scan(layer.text):
                begin, stop = layer.place(start, end)
                spans.add((begin, kind, stop))
        digest = xxhash.xxh3_128_digest(layer.text.encode(errors="surrogatepass"))
        opened = (digest, *layer.place(0, len(layer.text)))
        if opened not in seen:
            seen.add(opened)
            waiting.append(unwrapped(layer))
    return base, sorted(spans)


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of every span, joined by commas."""
    return ",".join([f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans])


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where the secrets of every row's whole text are.

    Columns: ``id_col``, ``base`` (spans in the text as it stands) and ``spans``
    (with those found in encoded parts), each as :func:`listed`. A null text is
    empty; repeated rows and null ids are passed on as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(text.as_py() or "") for text in batch.column(1)]
            columns = [pa.array([listed(pair[i]) for pair in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, "base", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, base string, spans string")


def redacted(text: str, mark: str = "[secret]") -> str:
    """The text with ``mark`` in place of each secret; overlapping ones become one."""
    parts, at = [], 0
    for start, _, end in find_secrets(text)[1]:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text_col`` replaced; all other columns and null texts stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and redacted(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    rows = docs.select(F.struct("*").alias("row"), text_col)
    clean = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return clean.select(
        *[F.col("text").alias(name) if name == text_col else F.col("row")[name].alias(name) for name in docs.columns]
    )
