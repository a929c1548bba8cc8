"""Encoding against the sentencepiece library, brute-force paths, and round trips."""

import itertools
import os
import random
import struct

import numpy as np
import pytest
import sentencepiece

from wattframe.llm import pieces


@pytest.fixture(scope="module")
def model():
    return pieces.load()


def _texts():
    rng = random.Random(3)
    yield from ["", " ", "    ", "a", "  two  spaces ", "tabs\t\tand\n\nlines\r\n", "日本語 и русский 🦙 ﬁ ½ é\u0301",
                "x" * 500, "\x00\x7f", "internationalisation, ununununun!!!!!!!! ======", "a" + " " * 37 + "b"]
    letters = "abcdefghinorstuvw  \n.,éüß€漢🦙"
    for _ in range(1500):
        yield "".join(rng.choices(letters, k=rng.randint(1, 60)))
    words = "the there therein in ing tion station antidisestablishment Über größe 12345 http://www.".split()
    for _ in range(500):
        yield rng.choice(["", " "]).join(rng.choices(words, k=12))


def test_same_pieces_as_the_library(model):
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    for text in _texts():
        numbers = np.frombuffer(model.encode(text), np.int32)
        assert numbers.tolist() == library.encode(text), repr(text)
        assert model.decode(numbers) == text


def _message(*fields):
    out = b""
    for number, value in fields:
        if isinstance(value, int):
            out += bytes([number << 3, value])
        elif isinstance(value, float):
            out += bytes([number << 3 | 5]) + struct.pack("<f", value)
        else:
            out += bytes([number << 3 | 2, len(value)]) + value
    return out


def test_unigram_path_is_the_best_of_all():
    scores = {"a": -2.0, "b": -3.0, "ab": -4.5, "ba": -3.5, "aba": -6.0, pieces.MARK: -1.0, pieces.MARK + "a": -2.5}
    model = pieces.Transducer(b"".join(_message((1, _message((1, p.encode()), (2, s)))) for p, s in scores.items())
                              + _message((2, _message((3, pieces.UNIGRAM))), (3, _message((3, 1), (4, 0)))))

    def ways(text):
        if not text:
            yield []
        for n in range(1, len(text) + 1):
            if text[:n] in scores:
                yield from ([text[:n], *rest] for rest in ways(text[n:]))

    for text in map("".join, itertools.product("ab", repeat=7)):
        best = max(sum(scores[p] for p in way) for way in ways(pieces.MARK + text))
        assert sum(scores[p] for p in model.path(pieces.MARK + text)) == pytest.approx(best)


def test_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "same text"), (3, "same text"), (None, "long " * 200_000)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, pieces string")
    got = pieces.decode(pieces.encode(docs, model), model).collect()
    assert [(r.doc_id, r.decoded) for r in got] == rows
    assert got[0].pieces is None and got[1].pieces == []
    assert pieces.encode(docs.limit(0), model).count() == 0
