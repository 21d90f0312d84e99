"""Token ids and decoded texts equal those of the sentencepiece library."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.llm.sentencepiece_bpe import Codec, read_model, with_decoded_text, with_token_ids

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    return Codec(read_model(MODEL))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from("  ▁aething=\n"), max_size=80), max_size=5))
def test_any_text(library, codec, texts):
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert codec.decode(ids) == library.decode(ids.tolist())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 31_999) | st.integers(0, 260), max_size=12))
def test_any_ids_decode(library, codec, ids):
    assert codec.decode(np.array(ids, "<u4")) == library.decode(ids)


def test_word_memory_starts_afresh(library, codec, monkeypatch):
    monkeypatch.setattr("tidepool.llm.sentencepiece_bpe.MOST_WORDS", 3)
    for text in ["the thing is here", "here is another thing", "the thing"]:
        assert codec.encode([text])[0].tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_table(library, odd_docs, odd_rows, no_docs):
    clashing = odd_docs.selectExpr("*", "'x' token_ids", "1 decoded_text")
    out = with_token_ids(clashing, read_model(MODEL), decoded_text=True)
    got = sorted((str(r.doc_id), np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded_text) for r in out.collect())
    encoded = [(str(r[0]), library.encode(r[1] or "", add_bos=True, add_eos=True)) for r in odd_rows]
    assert got == sorted((i, ids, library.decode(ids)) for i, ids in encoded)
    again = with_decoded_text(out.drop("decoded_text"), read_model(MODEL))
    assert sorted((str(r.doc_id), r.decoded_text) for r in again.collect()) == sorted((i, t) for i, _, t in got)
    assert with_token_ids(no_docs, read_model(MODEL)).count() == 0
