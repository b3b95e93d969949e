"""Cases in which operators have little or unusual input."""

from __future__ import annotations

import os

import numpy as np
import pytest

from feedwatch.llm import packing, quality


def test_documents_without_labels_score_one_half(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    features = quality.statistics(docs)
    trees = quality.train(features, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert {(r.doc_id, r.score) for r in quality.score(features, trees).collect()} == {(1, 0.5), (2, 0.5)}


@pytest.mark.parametrize("text", ["a <|endoftext|> b", "x<|endoftext|>y z", "two  spaces <|endoftext|>", "é plain text"])
def test_ids_are_those_of_a_plain_call(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.CachedTokenizer(path)([text])[0], "<u4").tolist() == want
