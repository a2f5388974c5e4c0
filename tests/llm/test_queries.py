"""What the corpus queries return, against plain Python on a delivered table."""

import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rosterlens.llm import queries, secrets
from rosterlens.llm.tokenization import default_tokenizer_path

PATTERNS = {
    "assign": r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"()AKIA[A-Z0-9]+",
    "hex": r"()[0-9a-f]+",
}


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def texts(root):
    table = pq.read_table(f"{root}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    return dict(zip(table["doc_id"], [text or "" for text in table["text"]], strict=True))


def digest(text):
    return sha256(text.encode()).hexdigest()


def results(df, *columns):
    return {row.doc_id: tuple(row[name] for name in columns) for row in df.collect()}


def test_token_digests_and_counts(spark, root, texts):
    library = Tokenizer.from_file(default_tokenizer_path())
    ids = {i: library.encode(text, add_special_tokens=False).ids for i, text in texts.items()}
    expected = {
        i: (len(x), digest(",".join(map(str, x))), digest(library.decode(x, skip_special_tokens=False))) for i, x in ids.items()
    }
    assert results(queries.bpe_round_trip(spark, root), "n_tokens", "ids_sha256", "decoded_sha256") == expected
    expected = {i: (len(texts[i].encode()), len(x), len(x) > 512) for i, x in ids.items()}
    assert results(queries.document_token_counts(spark, root), "n_bytes", "n_tokens", "over_limit") == expected
    assert {size[2] for size in expected.values()} == {True, False}


def test_secret_counts_and_digests(spark, root, texts):
    least = {"assign": 6, "access": 20, "hex": 24}
    expected = {}
    for i, text in texts.items():
        spans = [
            (m.start(), order, m.end(), kind)
            for order, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, text)
            if len(m[1] or m[0]) >= least[kind]
        ]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        expected[i] = (*[sum(span[3] == kind for span in spans) for kind in secrets.KINDS], digest(listed))
    assert results(queries.document_secrets(spark, root), "n_assign", "n_access", "n_hex", "base_sha256") == expected
    assert any(sum(row[:3]) for row in expected.values())


def test_line_digests(spark, root, texts):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate({i: i + 32 for i in range(65, 91)})

    holders = {}
    for i, text in texts.items():
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(i)
    expected = {}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(found := holders[key(x)]) < 3 or max(found) == i]
        expected[i] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    assert results(queries.deduplicated_lines(spark, root), "n_lines", "n_dropped", "kept_sha256") == expected
