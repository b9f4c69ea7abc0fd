"""Round trips and sampling of SentencePiece segmentations."""

import math
from collections import Counter

import pytest
import sentencepiece

from armada.llm import sentencepiece_codec as sc
from armada.sources.tables import read_table


@pytest.fixture(scope="module")
def codec():
    return sc.SampledCodec(sc.read_model())


def test_round_trips(codec):
    library = sentencepiece.SentencePieceProcessor(model_proto=sc.read_model())
    for text in ["a", " a  b ", "\n\n\tx", "▁ ▁a", "🙂é́", "<s></s><unk><0x41>", "   ", "x" * 50_000, "deep " * 9000, "\x00"]:
        ids = codec.encode([text], [1])[0].tolist()
        assert codec.decode(ids) == text
        assert library.decode(ids) == text
    assert codec.encode(["", "a", None], [1, 1, 1])[1].tolist() == [0, 0, 1, 1]


def test_paths_are_drawn_by_weight(codec):
    ids, starts = codec.encode(["then"] * 6000, list(range(6000)))
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip(starts, starts[1:]))
    weight = {i: w for w, i in codec.weights.values()}
    weights = {path: math.exp(sum(weight[i] for i in path)) for path in drawn}
    total = sum(weights.values())
    assert len(drawn) > 3
    for path, n in drawn.items():
        assert abs(n / 6000 - weights[path] / total) < 0.03
    alone, among = codec.encode(["then and again"], [5]), codec.encode(["other", "then and again"], [4, 5])
    assert alone[0].tolist() == among[0][among[1][1] :].tolist()


def test_documents(spark, sf001):
    documents = read_table(spark, sf001, "documents")
    rows = sc.encode_documents(documents, sc.read_model()).collect()
    assert len(rows) == documents.count() and all(r.lossless for r in rows)
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "x")], "doc_id long, text string, pieces string")
    assert [r.pieces for r in sc.encode_documents(odd, sc.read_model()).collect()] == [None, []]
    assert sc.encode_documents(odd.limit(0), sc.read_model()).count() == 0
