"""Byte-level token ids against tiktoken with the same ranks, and texts that come back from them."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken

from facetry.llm.byte_pairs import PATTERN, decode_documents, encode_documents, read_ranks

SCHEMA = "doc_id string, text string, ids string, data string"


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_and_texts(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ranks = {token: rank for rank, token in enumerate(read_ranks(path))}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(5)
    texts = [None, "", " ", "a  b\n\n  c\t", "see <|endoftext|> <unk> <s>", "it's 'LL we'll don't'x", "x\x00\x1c\x85 　 y", "ab" * 60_000,
             "Straße naïve 漢字 🙂👨‍👩‍👧 ½² ▁▁", "same", "same", *["".join(map(chr, rng.integers(9, 900, 60))) for _ in range(200)]]
    documents = spark.createDataFrame([(f"d{k}" if k else None, text, "i", "d") for k, text in enumerate(texts)], SCHEMA).repartition(3)
    found = {r["doc_id"]: r for r in decode_documents(encode_documents(documents, path), path).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        row = found[f"d{k}" if k else None]
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode_ordinary(text or ""), text
        assert bytes(row["data"]).decode() == (text or "")


def test_partial_characters_missing_ids_and_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = read_ranks(path)
    half = np.array([tokens.index(b"\xe6")], "<u4").tobytes()
    encoded = spark.createDataFrame([(1, half), (2, None)], "doc_id long, ids binary")
    assert {r["doc_id"]: r["data"] for r in decode_documents(encoded, path).collect()} == {1: b"\xe6", 2: None}
    assert encode_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_rank_files_must_be_whole(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="leaves out"):
        read_ranks(str(tmp_path / "ranks"))
