"""Operators on document texts against plain Python, on rows built here, odd ones included.

All texts, credentials and keys are made up for the tests.
"""

import base64
import gzip
import json
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from urllib.parse import quote

import numpy as np
import pytest
from tokenizers import Tokenizer

from rosterlens.llm import (
    bpe,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    secrets,
    token_counts,
    token_files,
)
from rosterlens.llm.tokenization import default_tokenizer_path

WORDS = "the of naïve Straße über house river, stone. 12 1,000 don't we'll — 東京 🙂 x՘y".split(" ")
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "one two three", "  two  spaces ", "tab\tand\r\nreturn", "x<|endoftext|>y", " nbsp ",
    "a" * 30_000, "same text in two rows, twice", "same text in two rows, twice", "ends with break\n", "100% sure \\u0041 %zz",
]


def texts():
    random.seed(3)
    made = [" ".join(random.choices(WORDS, k=random.randint(1, 90))) for _ in range(40)]
    lines = [f"This line number {i} recurs in many documents." for i in range(4)]
    made += ["\n".join([*random.choices(lines, k=3), made[i], lines[0].upper() + "  "]) for i in range(20)]
    copies = [f"{made[5]} {made[6]} {made[7]} {made[8]} {'edited ' * i}" for i in range(8)]
    return [*ODD_TEXTS, *made, *copies]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 7 == 0 else "en", "a", i, "x") for i, text in enumerate(texts())]
    # Columns named like those that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id long, row string").cache()


@pytest.fixture(scope="module")
def encoded():
    library = Tokenizer.from_file(default_tokenizer_path())
    return library, [library.encode(text or "", add_special_tokens=False).ids for text in texts()]


def by_id(df, *columns):
    return {row[0]: tuple(row[1:]) for row in df.select("doc_id", *columns).collect()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_bpe_equals_the_library_and_decodes(docs, encoded):
    library, ids = encoded
    path = default_tokenizer_path()
    got = by_id(bpe.decode(bpe.encode(docs, path), path), "ids", "text")
    assert got == {i: (x, library.decode(x, skip_special_tokens=False)) for i, x in enumerate(ids)}


def test_decoding_cut_characters_and_nulls(spark, encoded):
    library, path = encoded[0], default_tokenizer_path()
    ids = library.encode("🙂東", add_special_tokens=False).ids
    rows = [(1, ids[:1]), (2, ids), (3, None), (4, []), (5, ids[1:])]
    got = by_id(bpe.decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"), path), "text")
    assert got == {i: (None if x is None else library.decode(x),) for i, x in rows}


def test_token_counts(docs, encoded):
    got = by_id(token_counts.count_tokens(docs.repartition(40), default_tokenizer_path()), "n_bytes", "n_tokens")
    assert got == {i: (len((text or "").encode()), len(encoded[1][i])) for i, text in enumerate(texts())}


def test_summaries_keep_frequent_words():
    counts = Counter({"often": 50, "sometimes": 20, **{f"rare{i}": 1 for i in range(30)}})
    assert token_counts.trimmed(counts, 2) == {"often": 49, "sometimes": 19}


def test_token_files_hold_every_document_in_order(docs, encoded):
    manifest = token_files.write_sequences(docs, default_tokenizer_path(), length=16)
    expected, at = {}, 0
    for i, ids in enumerate(encoded[1]):
        expected[i] = (at, len(ids) + 1, crc([*ids, 0]))
        at += len(ids) + 1
    assert by_id(token_files.read_documents(manifest), "start", "n_tokens", "ids_crc32") == expected
    first = manifest.orderBy("number").first()
    ids, mask = token_files.sequence(token_files.open_sequences(first.path), 0)
    stream = [token for document in encoded[1] for token in [*document, 0]]
    assert ids[: mask.true_count].tolist() == stream[: min(16, first.n_tokens)]


def test_packing_is_gapless_whole_and_tight(docs, encoded):
    packed = packing.pack_documents(docs, default_tokenizer_path(), capacity=64, keep_ids=True).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(packed, key=lambda row: (row.doc_id, row.piece)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.length, row.ids_crc32) == (len(whole[row.doc_id]), len(ids), crc(ids))
        whole[row.doc_id] += ids
        sequences[row.sequence_id].append((row.offset, row.length))
    assert whole == {i: [*ids, 2] for i, ids in enumerate(encoded[1])}
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)]).tolist()
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    bound = packing.least_sequences(Counter(row.length for row in packed), 64)
    assert bound <= len(sequences) <= bound + 1


def fewest_sequences(lengths, capacity):
    """By trying all ways to place each piece."""
    best = len(lengths)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= lengths[at] and room not in rooms[:i]:
                place(at + 1, [*rooms[:i], room - lengths[at], *rooms[i + 1 :]])
        place(at + 1, [*rooms, capacity - lengths[at]])

    place(0, [])
    return best


def test_plans_are_the_shortest_and_use_up_all_pieces():
    random.seed(5)
    for _ in range(200):
        capacity = random.choice([10, 20, 30])
        lengths = sorted((random.randint(1, capacity) for _ in range(random.randint(0, 11))), reverse=True)
        used, sequences = Counter(), 0
        for pattern, times in packing.plan_sequences(Counter(lengths), capacity):
            assert sum(pattern) <= capacity and times > 0
            used.update({length: n * times for length, n in Counter(pattern).items()})
            sequences += times
        assert used == Counter(lengths) and sequences == fewest_sequences(lengths, capacity)


def test_fillings_are_all_that_nothing_dominates():
    random.seed(6)
    for _ in range(100):
        counts, room = Counter(random.randint(1, 12) for _ in range(7)), random.randint(5, 15)
        pieces = list(counts.elements())
        every = {tuple(sorted(some, reverse=True)) for n in range(8) for some in combinations(pieces, n) if sum(some) <= room}

        def covers(one, other):
            """Whether the pieces of ``other`` can be dealt to those of ``one`` without exceeding any."""
            if not other:
                return True
            return any(
                size >= other[0] and covers((*one[:i], size - other[0], *one[i + 1 :]), other[1:])
                for i, size in enumerate(one)
            )

        expected = {other for other in every if not any(one != other and covers(one, other) for one in every)}
        found = [filling for filling in packing.fillings(sorted(counts), counts, room) if filling is not None]
        assert set(found) == expected and len(found) == len(expected)
        assert [sum(filling) for filling in found] == sorted(map(sum, found), reverse=True)


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_all_pairs(docs, size):
    sets = [shingle_set(text, size) for text in texts()]
    root = list(range(len(sets)))
    for _ in sets:
        for i, one in enumerate(sets):
            for j, other in enumerate(sets[:i]):
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    root[i] = root[j] = min(root[i], root[j])
    got = by_id(near_duplicates.near_duplicates(docs, size), "n_shingles", "component_id", "kept")
    assert len(set(root)) < len(root) - 3
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_loose_group_is_joined_through_far_members(spark):
    # Each text shares 90 % with the next one and less with those further on.
    words = [f"word{i}" for i in range(900)]
    chain = [(i, " ".join(words[8 * i : 8 * i + 200])) for i in range(60)]
    groups = near_duplicates.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"), 4)
    assert {row.component_id for row in groups.collect()} == {0}


def test_pairs_in_a_large_family_are_all_found(spark, monkeypatch):
    # Pages of one template, alike by 0.74 and so not linked; each of the last 300 is a near copy of one before.
    # Short runs stand for a family of many more pages.
    monkeypatch.setattr(near_duplicates, "REGION_ROWS", 16)
    template = " ".join(f"common{i}" for i in range(170))
    pages = [template + "".join(f" own{page}x{i}" for i in range(30)) for page in range(3000)]
    copies = [" ".join([*pages[page].split()[:-19], *[f"new{page}x{i}" for i in range(19)]]) for page in range(300)]
    docs = spark.createDataFrame(list(enumerate(pages + copies)), "doc_id long, text string")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 50)
    try:
        got = by_id(near_duplicates.near_duplicates(docs), "component_id")
    finally:
        spark.conf.set(batch, before)
    assert got == {i: (i if i < 3000 else i - 3000,) for i in range(3300)}


def line_key(line):
    return line.strip(" \t\n\v\f\r").translate({i: i + 32 for i in range(65, 91)})


def test_line_dedup_equals_plain_python(docs):
    holders = defaultdict(set)
    for i, text in enumerate(texts()):
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(i)
    expected = {}
    for i, text in enumerate(texts()):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(line_key(x)) < 20 or len(h := holders[line_key(x)]) < 3 or max(h) == i]
        expected[i] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept), "x")
    got = by_id(line_dedup.drop_repeated_lines(docs), "text", "n_lines", "n_dropped", "row")
    assert got == expected and sum(row[2] for row in expected.values()) > 20


def test_line_index_forgets_deleted_documents(docs):
    named = docs.select("id", "text")
    old, new = named.filter("id < 40"), named.filter("id >= 40")
    before = line_dedup.count_references(old)
    both = line_dedup.add_documents(before, new)
    rows = lambda df: sorted(map(tuple, df.select("high", "low", "n_documents", "keeper").collect()))
    assert rows(both) == rows(line_dedup.count_references(named))
    assert rows(line_dedup.remove_documents(both, new, old)) == rows(before)
    assert rows(line_dedup.remove_documents(both, old, new)) == rows(line_dedup.count_references(new))


def test_cuckoo_filter_forgets_and_overflows():
    random.seed(1)
    keys = np.array([[random.getrandbits(62), random.getrandbits(62)] for _ in range(200)])
    held = line_dedup.CuckooFilter(64)
    for high, low in keys.tolist():
        held.add(high, low)
    assert not held.full and held.holds(keys[:, 0], keys[:, 1]).all()
    assert held.holds(keys[:, 1], keys[:, 0]).sum() < 5
    for high, low in keys[:100].tolist():
        held.remove(high, low)
    assert held.holds(keys[100:, 0], keys[100:, 1]).all() and held.holds(keys[:100, 0], keys[:100, 1]).sum() < 5
    small = line_dedup.CuckooFilter(2)
    for high, low in keys.tolist():
        if not small.full:
            small.add(high, low)
    assert small.full and small.holds(keys[:, 0], keys[:, 1]).all()


def test_secrets_in_layers_keep_their_places():
    plain = 'password = "hunter22x"'
    hidden = base64.b64encode(gzip.compress(plain.encode())).decode()
    text = f"é {hidden} and {quote('tokén: abcdefgh12 token: abcdefgh12')} \\u0070asswd=zyxwvu ok"
    base, spans = secrets.find_secrets(text)
    assert base == [] and [text[a:b] for a, _, b in spans] == [
        hidden, "token%3A%20abcdefgh12", "\\u0070asswd=zyxwvu"
    ]
    twice = quote(base64.b64encode(quote(plain, safe="").encode()).decode(), safe="")
    assert "hunter" not in secrets.redacted(twice) and secrets.redacted(f"a {twice} b") in ("a [secret] b", "a [secret]%3D b", "a [secret]%3D%3D b")
    assert secrets.redacted("nothing to hide, 100% sure") == "nothing to hide, 100% sure"


def test_copies_of_a_nested_layer_are_all_opened():
    inner = base64.b64encode(b"password = hunter22x").decode()
    outer = base64.b64encode(inner.encode()).decode()
    assert secrets.redacted(f"{outer} and {outer}") == "[secret] and [secret]"
    padded = base64.b64encode(gzip.compress(b" " * 3_000_000 + b"password = hunter22x")).decode()
    assert "H4sI" not in secrets.redacted(f"x {padded}")


@pytest.mark.parametrize("odd", [b"\xef\xbb\xbf", "👩\u200d💻 ".encode(), b"soft\xc2\xadhyphen ", b"\0", b"caf\xe9 "])
def test_odd_characters_hide_no_secret(odd):
    data = odd + b"password = hunter22x"
    assert secrets.redacted(f"a {base64.b64encode(data).decode()} b") == "a [secret] b"
    assert "%68%75%6E" not in secrets.redacted("".join(f"%{byte:02X}" for byte in data))


@pytest.mark.parametrize("pack", [gzip.compress, zlib.compress, lambda data: zlib.compress(data, 5)])
def test_compressed_layers_are_opened_to_the_end(pack):
    packed = pack(b"some words first, password = hunter22x, and others after it")
    for data in (packed, pack(packed), pack(pack(packed))):
        literal, latin = repr(data)[1:], json.dumps(data.decode("latin-1"))
        assert secrets.redacted(f"a {base64.b64encode(data).decode()} b") == "a [secret] b"
        assert secrets.redacted(f"a={quote(data, safe='')}&b") == "a=[secret]&b"
        assert secrets.redacted(f"a {literal} b") == f"a {literal[0]}[secret]{literal[0]} b"
        assert secrets.redacted(f"a {latin} b") == 'a "[secret]" b'
        assert secrets.redacted("".join(f"\\x{byte:02x}" for byte in data)) == "[secret]"


@pytest.mark.parametrize("filler", ["", " ", "some words ", "x", "a line\n", "%41", "東京"])
def test_secrets_in_long_compressed_texts(monkeypatch, filler):
    monkeypatch.setattr(secrets, "WINDOW", 4096)
    monkeypatch.setattr(secrets, "OVERLAP", 256)
    inner = base64.b64encode(b"only here: password = hunter22x").decode()
    for before in range(0, 9000, 271):
        for secret in ("password = hunter22x", f" {inner} "):
            plain = filler * (before // max(len(filler), 1)) + " " + secret + " " + filler * 2000
            packed = gzip.compress(plain.encode())
            for data in (packed, gzip.compress(packed)):
                assert secrets.redacted(f"a {base64.b64encode(data).decode()} b") == "a [secret] b"


def test_inflating_takes_little_memory():
    words = b"nothing to see here, only words\n" * 32_768
    packer = zlib.compressobj()
    data = b"".join([*[packer.compress(words) for _ in range(100)], packer.compress(b"token=hunter22x"), packer.flush()])
    hidden = base64.b64encode(data).decode()
    tracemalloc.start()
    assert secrets.redacted(f"a {hidden} b") == "a [secret] b"
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000 < 100 * len(words)


@pytest.mark.parametrize("width", [50, 64, 76])
@pytest.mark.parametrize("gap", ["\n", "\r\n", "\n    ", "\\n"])
def test_base64_is_read_over_line_ends(width, gap):
    random.seed(7)
    for before in range(30, 60):
        plain = ("." * before + " password = hunter22x " + "".join(random.choices("abc, ", k=200))).encode()
        for data in (plain, gzip.compress(plain)):
            run = base64.b64encode(data).decode()
            wrapped = gap.join(run[at : at + width] for at in range(0, len(run), width))
            text = f"see:{gap}{wrapped}{gap}The end of it"
            spans = secrets.find_secrets(text)[1]
            assert len(spans) == 1 and text[spans[0][0] : spans[0][2]] in wrapped
            if data != plain:
                assert secrets.redacted(text) == f"see:{gap}[secret]{gap}The end of it"


@pytest.mark.parametrize("path", ["files/", "example/files/", "a-b_c/", "some-longer-name/v2/"])
def test_base64_is_found_behind_other_characters(path):
    plain = b"password = hunter22x?>~ and more"
    for data in (plain, gzip.compress(plain), zlib.compress(plain)):
        hidden = base64.urlsafe_b64encode(data).decode()
        clean = secrets.redacted(f"https://h.example/{path}{hidden} ok")
        assert clean.startswith("https://h.example/") and clean.endswith("[secret] ok") and hidden[:20] not in clean


def test_redaction_keeps_rows_and_columns(spark, docs):
    docs = docs.filter("text is null or length(text) < 30000")  # the longest one looks like a hexadecimal key
    clean = secrets.redact_secrets(docs)
    assert clean.columns == docs.columns and clean.exceptAll(docs).count() == 0
    access = "AKIA" + "Z9" * 8
    marked = spark.createDataFrame([(1, f"key {access}, token=abc"), (2, None)], "doc_id long, text string")
    assert by_id(secrets.redact_secrets(marked), "text") == {1: ("key [secret], token=abc",), 2: (None,)}
    assert by_id(secrets.secret_spans(marked), "base", "spans") == {1: ("access:4:24", "access:4:24"), 2: ("", "")}


def test_quality_counts_and_verdicts(spark):
    random.seed(2)
    good = [" ".join(random.choices([f"w{i}" for i in range(400)], k=120)) for _ in range(300)]
    loud = [text.upper() for text in good[:5]]
    signs = [text.replace(" ", " $$ ") for text in good[5:10]]
    every = [*good, *loud, *signs, *texts()]
    rows = [(i, text, "en" if i % 2 else None, "s", 0) for i, text in enumerate(every)]
    judged = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int"))
    got = by_id(judged.selectExpr("row.doc_id", "*"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, text in enumerate(every):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {j + k for j, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
        assert got[i][:6] == expected, text
    assert all(got[i][6] for i in range(300)) and not any(got[i][6] for i in range(300, 310))


def test_empty_tables(spark, docs):
    none, path = docs.limit(0), default_tokenizer_path()
    for result in (
        bpe.decode(bpe.encode(none, path), path),
        token_counts.count_tokens(none, path),
        token_files.read_documents(token_files.write_sequences(none, path)),
        packing.pack_documents(none, path),
        near_duplicates.near_duplicates(none),
        line_dedup.drop_repeated_lines(none),
        secrets.redact_secrets(none),
        quality.good_documents(none),
    ):
        assert result.count() == 0
