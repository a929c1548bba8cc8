"""Tokens against the tokenizers library, and odd rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wattframe.llm import byte_pairs


@pytest.fixture(scope="module")
def model():
    return byte_pairs.load()


def _texts():
    rng = random.Random(5)
    yield from ["", " ", "    ", "don't we'll 's ' s ''s 'sx's 'lll", "<|endoftext|> x  <|endoftext|><|endoftext|>'s", "a" * 5000,
                "x \n", "a'", "\n's", "\n 's", "\u0085a  b　", "é \U0001f999 กำ", "1234567890 ½ ٣", "\x00\x7f"]
    letters = "abcdefgst remvdl  \n\t''''.,!?1239éßüÑ漢🦙  "
    for _ in range(8000):
        yield "".join(rng.choices(letters, k=rng.randint(1, 60)))


def test_same_tokens_as_the_library(model):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.MODEL_FILE))
    texts = list(_texts())
    tokens, counts = model.encode(pa.array(texts))
    parts = np.split(tokens, np.cumsum(counts)[:-1])
    for text, part, expected in zip(texts, parts, library.encode_batch(texts, add_special_tokens=False)):
        assert part.tolist() == expected.ids, repr(text)
        assert model.decode(part) == library.decode(expected.ids, skip_special_tokens=False)


def test_pairs_that_stay_apart(model):
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 2000, (2, 20_000))
    expected = [model.merged(model.output[i] + model.output[j]) == [i, j] for i, j in zip(a, b)]
    assert model.apart(a, b).tolist() == expected and 0 < sum(expected) < len(expected)


def test_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "same text"), (3, "same text"), (None, "long " * 200_000), (5, "y" * 300_000)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, tokens string")
    got = byte_pairs.decode(byte_pairs.encode(docs, model), model).collect()
    assert [(r.doc_id, r.decoded) for r in got] == rows
    assert got[0].tokens is None and got[1].tokens == []
    assert byte_pairs.encode(docs.limit(0), model).count() == 0


def test_tokens_are_decoded_in_bounded_runs(spark, model):
    lists = [[1, 2], None, [], [3] * 7, [4], [5, 6], [7], []]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(9), "tokens": pa.array([[0], *lists], pa.list_(pa.int32()))}).slice(1)
    runs = [part.column("tokens").to_pylist() for part in byte_pairs.token_slices(batch, 4)]
    assert runs == [[[1, 2], None, []], [[3] * 7], [[4], [5, 6], [7], []]]
    many = spark.range(0, 300, 1, 1).selectExpr("id", "array_repeat(65, 5000) tokens")
    sizes = byte_pairs.decode(many, model).mapInArrow(lambda parts: parts, "id long, tokens array<int>, decoded string")
    assert sizes.where(f"decoded = '{model.decode(np.array([65])) * 5000}'").count() == 300
