"""Secrets on made-up credentials: plain patterns, nested encodings, span mapping, odd rows."""

import base64
import bz2
import gzip
import hashlib
import random
import string
import time
import zlib
from urllib.parse import quote

import pytest
import zstandard

from wattframe.llm import secrets
from wattframe.llm.secrets import find_secrets, redact, scan, secrets_of

PLAIN = 'password = "abcdef1234"'  # made up for the test


@pytest.mark.parametrize("text,spans", [
    ("x token: abc y", []),
    ("x ToKeN: abcdef y", [(0, 2, 15)]),
    ("token: token : abcdefgh", []),  # the first match takes the second keyword, and its value is short
    ("AKIA" + "A" * 15, []),
    ("AKIA" + "A" * 17 + "a", [(1, 0, 21)]),
    ("0" * 23, []),
    ("g" + "0a" * 12 + "G", [(2, 1, 25)]),
    ("pa\u017f\u017fword=abcdefg", []),  # only ASCII letters count as the keyword's
])
def test_plain_patterns(text, spans):
    assert list(scan(text)) == spans


def _wrapped(text):
    b64 = base64.b64encode
    yield quote(text, safe="").replace("a", "%61")
    yield "".join(f"\\u{ord(c):04x}" for c in text)
    yield "".join(f"&#{ord(c)};" for c in text)
    yield b64(text.encode()).decode()
    yield b64(gzip.compress(text.encode())).decode()
    yield b64(b64(gzip.compress(b64(quote(text, safe="").encode())))).decode()


@pytest.mark.parametrize("wrapped", list(_wrapped(PLAIN)))
def test_encoded_secrets_map_to_their_source(wrapped):
    found = secrets_of(f"é before {wrapped} after")
    assert [k for _, k, _, _ in found] == [0]
    start, _, end, layer = found[0]
    assert layer > 0 and 9 <= start < end <= 9 + len(wrapped)
    assert end - start > len(wrapped) * 0.9


@pytest.mark.parametrize("pack", [gzip.compress, bz2.compress, zstandard.compress])
def test_secret_below_many_layers_and_in_later_members(pack):
    data = pack(b"first part, ") + pack(PLAIN.encode())
    for _ in range(12):
        data = pack(data)
    assert [k for _, k, _, _ in secrets_of(base64.b64encode(data).decode())] == [0]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("before,after", [("", ""), ("see ", " end"), ("attachment-follows\n", "\nend"), ("data: ", "\n\nend")])
@pytest.mark.parametrize("shift", [0, 7, 40])
def test_secret_in_wrapped_base64(pack, before, after, shift):
    notes = " ".join(f"note {i * i} of day {i}" for i in range(20))  # made up, like the password
    run = base64.b64encode(pack(f"{notes[:40 + shift]} {PLAIN} {notes}".encode())).decode()
    block = "\n".join(run[k:k + 76] for k in range(0, len(run), 76))
    (start, kind, end, _), *more = secrets_of(before + block + after)
    assert (kind, more) == (0, [])
    assert start == len(before) and end >= len(before + block) - 78


@pytest.mark.parametrize("pack", [bytes, gzip.compress, bz2.compress, zstandard.compress])
@pytest.mark.parametrize("around", ["https://a.example/files/%s/download", "/v1/part-of_a/%s", "blob_%s and more"])
def test_base64_after_a_word_and_a_sign(pack, around):
    run = base64.b64encode(pack(f"{PLAIN} of a day".encode())).decode().rstrip("=")
    text = around % run
    (start, kind, end, _), *more = secrets_of(text)
    assert (kind, more) == (0, []) and start == text.index(run) and end >= start + len(run) - 4


@pytest.mark.parametrize("filler", [b"all is well today ", b"x"])
@pytest.mark.parametrize("pack", [gzip.compress, bz2.compress, zstandard.compress, zlib.compress])
def test_secret_at_the_end_of_much_unpacked_data(monkeypatch, filler, pack):
    monkeypatch.setattr(secrets, "LONGEST", 6 << 20)
    data = pack(filler * (15_000_000 // len(filler)) + b" " + PLAIN.encode())
    assert [k for _, k, _, _ in secrets_of(base64.b64encode(data).decode())] == [0]


def test_secret_across_chunks(monkeypatch):
    for name, size in (("CHUNK", 4096), ("OVERLAP", 1024), ("LONGEST", 65536), ("STEP", 64)):
        monkeypatch.setattr(secrets, name, size)
    for before in range(4000, 4120, 7):
        data = b"a b " * (before // 4) + b"." * (before % 4) + PLAIN.encode() + b" c d" * 3000
        assert len(secrets_of(base64.b64encode(gzip.compress(data)).decode())) == 1


def test_many_secrets_in_one_text():
    text = "%20" + " ".join(f"{k:032x}" for k in range(100_000))
    began = time.monotonic()
    assert len(secrets_of(text)) == 100_000
    assert time.monotonic() - began < 20


def _spans_by_brute_force(text):
    """Plainly written secrets, character by character, without the scanner's patterns."""
    found, letters = [], string.ascii_letters + string.digits
    for kind, begins, chars, least in (("access", "AKIA", string.ascii_uppercase + string.digits, 20), ("hex", "", "0123456789abcdef", 24)):
        at = 0
        while at < len(text):
            end = at + len(begins)
            while text.startswith(begins, at) and end < len(text) and text[end] in chars:
                end += 1
            if end - at >= least and text.startswith(begins, at):
                found.append((kind, at, end))
            at = max(end, at + 1) if text.startswith(begins, at) else at + 1
    at = 0
    while at < len(text):
        word = next((w for w in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at:at + len(w)].lower() == w), None)
        at += 1
        if word is None:
            continue
        end = at - 1 + len(word)
        end += text[end:end + 1] in ("'", '"')
        while text[end:end + 1] == " ":
            end += 1
        if text[end:end + 1] not in (":", "="):
            continue
        end += 1
        while text[end:end + 1] == " ":
            end += 1
        end += text[end:end + 1] in ("'", '"')
        value = end
        while end < len(text) and text[end] in letters + "+/_.=-":
            end += 1
        if end > value:
            if end - value >= 6:
                found.append(("assign", at - 1, end))
            at = end
    order = ["assign", "access", "hex"]
    return sorted(found, key=lambda f: (f[1], order.index(f[0])))


def test_digests_of_plain_secrets(spark, table_dir):
    """Counts and digests of the report against brute force, on texts made up of fragments."""
    rng = random.Random(5)
    bits = ["password", "Token", "api_key", "secret", "AKIA", "ABCDEFGH12345678", "0a1b2c3d4e5f", "=", ": ", '"', " ", "é", "x9", "\n"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(60))) for _ in range(400)]
    rows = [(i, t, 1) for i, t in enumerate([*texts, None, "", texts[3]])]
    folder = table_dir(documents=spark.createDataFrame(rows, "doc_id long, text string, n_hex int"))
    got = {r.doc_id: r for r in secrets.secret_spans(spark, folder).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        spans = _spans_by_brute_force(text or "")
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert got[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), text
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(s[0] == k for s in spans) for k in secrets.KINDS]


def test_rows_and_redaction(spark):
    rows = [(1, None, 5), (2, "", 5), (3, f"a {PLAIN} b", 5), (3, f"a {PLAIN} b", 5), (None, "0a" * 20, 5),
            (4, "word " * 300_000 + PLAIN, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = sorted(((r.doc_id or 0, [(s.kind, s.start, s.end) for s in r.spans]) for r in find_secrets(docs).collect()))
    one = [("assign", 2, 2 + len(PLAIN) - 1)]
    assert got == [(0, [("hex", 0, 40)]), (1, []), (2, []), (3, one), (3, one),
                   (4, [("assign", 1_500_000, 1_500_000 + len(PLAIN) - 1)])]
    clean = redact(docs)
    assert clean.columns == docs.columns
    texts = [r.text for r in clean.collect()]
    assert texts[0] is None and texts[1] == "" and texts[2] == 'a [secret]" b' and texts[4] == "[secret]"
    assert find_secrets(docs.limit(0)).count() == 0
