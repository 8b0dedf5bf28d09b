import os
import random

import numpy as np
import pytest

from headway.llm.sentence_pieces import PieceEncoder, decode_ids, encode_texts
from small_corpus import SCHEMA, corpus, texts


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_random_texts_match_the_library(model):
    pieces, rng = PieceEncoder(model), random.Random(4)
    bits = [*"aabcdeeé ²._▁▁  \n\t\0'\"{}(),;=-1230日本ﬁ𝔘", "the", " of", "   ", "====", "<s>", "<0x41>", "́", "\r\n"]
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 40)))
        assert pieces.encode(text) == pieces.by_library(text), repr(text)
    run = "=" * 50_000
    assert pieces.encode(run) == pieces.by_library(run)


def test_a_difference_from_the_library_is_reported(model):
    pieces = PieceEncoder(model)
    pieces.ranks["qz"] = 0
    pieces.ids["qz"] = 5    # a made-up merge that the library doesn't have
    assert pieces.encode_checked(["plain words", "a qz b"])[1] == [True, False]


def test_round_trip_of_a_table(spark, model):
    rows = texts(rows=40)
    docs = corpus(spark, rows)
    encoded = encode_texts(docs.withColumnRenamed("shard", "IDS"), model)
    assert encoded.columns == [c for c in docs.columns if c != "shard"] + ["ids", "same_as_library"]
    decoded = decode_ids(encoded, model).collect()
    assert len(decoded) == len(rows)
    for r in decoded:
        assert r.same_as_library and r.decoded == (r.text or "")
        ids = np.frombuffer(r.ids, "<u4")
        assert (ids[0], ids[-1]) == (1, 2) and (r.text or len(ids) == 2)
    assert decode_ids(encode_texts(spark.createDataFrame([], SCHEMA), model), model).count() == 0
