"""Word pieces, against the tokenizers library."""

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockflow.llm import word_bpe
from stockflow.llm.queries import WORD_TOKENIZER

TEXTS = [
    None, "", " \n\t\x0b", "word", "aaaa aaaaaaa aaa", "banana BANANAS, can't 'll they're 's", "x" * 5000, "日本語" * 3000,
    "one<|endoftext|>two <|startoftext|> <|ENDOFTEXT|>", "é ̈a ΣΑΣ İI ß ǅ", "1234 ½² v2.0", "a\x1cb\x85c d​e　f\x00",
    "Grüße, señor! ¿Qué? ça va...", "abab" * 300, "word",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


@pytest.mark.parametrize("group, cached", [(word_bpe.GROUP_PARTS, word_bpe.CACHED_PARTS), (5, 3)])
def test_ids_and_texts_equal_the_library(monkeypatch, path, group, cached):
    monkeypatch.setattr(word_bpe, "GROUP_PARTS", group)
    monkeypatch.setattr(word_bpe, "CACHED_PARTS", cached)
    known, coder = Tokenizer.from_file(path), word_bpe.WordPairCoder(path)
    letters = ["".join(map(chr, range(start, start + 50))) for start in range(0, 0xD7D0, 50)]
    texts = [*(t or "" for t in TEXTS), *letters, *(" a".join(t) for t in letters)]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        expected = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert coder.decode(ids) == known.decode(expected, skip_special_tokens=False)


def test_digests_and_ids(spark, path):
    known = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 1, "y") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_tokens int, d string")
    digests = {r.doc_id: tuple(r)[1:] for r in word_bpe.word_encoding_digest(docs, path).collect()}
    lists = {r.doc_id: r.ids for r in docs.select("doc_id", word_bpe.word_token_ids(docs["text"], path).alias("ids")).collect()}
    for i, text in enumerate(TEXTS):
        ids = known.encode(text or "", add_special_tokens=False).ids
        parts = " ".join(map(str, ids)), known.decode(ids, skip_special_tokens=False)
        assert lists[i] == ids
        assert digests[i] == (len(ids), *(hashlib.sha256(p.encode()).hexdigest() for p in parts))
    assert word_bpe.word_encoding_digest(docs.filter("doc_id < 0"), path).count() == 0
