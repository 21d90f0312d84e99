"""Word frequencies are exact; the attention model is causal, sums to one and learns."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import language_model
from tidepool.llm.language_model import CONTEXT, WINDOW, AttentionModel, train, with_scores
from tidepool.llm.sentencepiece_bpe import read_model

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def cycle_model():
    rng = np.random.default_rng(1)
    texts = [(np.arange(200) + rng.integers(40)) % 40 + 3 for _ in range(60)]
    return train(np.concatenate([AttentionModel.windows(t, 1) for t in texts]), np.bincount(np.concatenate(texts), minlength=200), 1)


def test_probabilities_sum_to_one_and_look_back_only(cycle_model):
    text = np.arange(3, 3 + WINDOW + 20) % 40 + 3
    for at in (0, 5, WINDOW, WINDOW + 7):
        chances = [cycle_model.score([np.r_[text[:at], i]], 1)[-1] for i in range(200)]
        assert math.isclose(sum(10**c for c in chances), 1, rel_tol=1e-4)
    changed = np.r_[text[:30], 150, text[31:]]
    assert np.allclose(cycle_model.score([text], 1)[:30], cycle_model.score([changed], 1)[:30])


def test_learns_an_order_that_frequencies_cannot_tell(cycle_model):
    held_out = np.arange(17, 317) % 40 + 3
    assert cycle_model.score([held_out], 1)[CONTEXT:].mean() > math.log10(1 / 40) + 0.7


def test_windows_score_each_id_once():
    ids = np.arange(1000, 1000 + 2 * WINDOW + 5)
    rows = AttentionModel.windows(ids, 1)
    assert rows[:, CONTEXT + 1 :].ravel().tolist() == [*ids.tolist(), *[1] * (WINDOW - 5)]
    assert rows.shape == (3, WINDOW + CONTEXT + 1) and rows[1, CONTEXT] == ids[WINDOW - 1] and rows[0, CONTEXT] == 1


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no piece_bpe_32k.model")
@pytest.mark.parametrize("common", [1 << 17, 5])
def test_table(spark, odd_docs, odd_rows, no_docs, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    split = lambda t: (t or "").encode().lower().split()
    learnt = [r for r in odd_rows if r[0] is not None and r[0] % 2]
    counts = Counter(w for r in learnt for w in split(r[1]))
    total, distinct = sum(counts.values()) + len(learnt), len(counts) + 1
    want = []
    for i, text, *_ in odd_rows:
        each = [*[counts[w] for w in split(text)], len(learnt)]
        want.append((str(i), len(each), sum(c > 0 for c in each), total, round(sum(math.log10((c + 1) / (total + distinct + 1)) for c in each), 4)))
    out = with_scores(odd_docs.selectExpr("*", "'x' score", "1 n_tokens"), odd_docs.where("doc_id % 2 = 1"), read_model(MODEL)).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in out) == sorted(want)
    assert all(r.score < 0 and math.isfinite(r.score) for r in out)
    assert with_scores(no_docs, no_docs, read_model(MODEL)).count() == 0


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no piece_bpe_32k.model")
def test_all_training_texts_count(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 5)
    tokenizer, scores = read_model(MODEL), []
    for common in (1 << 17, 5):
        monkeypatch.setattr(language_model, "COMMON_WORDS", common)
        scores.append(sorted((str(r.doc_id), r.score) for r in with_scores(odd_docs, odd_docs, tokenizer).collect()))
    assert [i for i, _ in scores[0]] == [i for i, _ in scores[1]]
    assert np.allclose([s for _, s in scores[0]], [s for _, s in scores[1]], rtol=1e-5)


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no piece_bpe_32k.model")
@pytest.mark.parametrize("most", [1 << 20, 50])
def test_counts_cover_all_texts(spark, odd_docs, monkeypatch, most):
    monkeypatch.setattr(language_model, "MOST_WORDS", most)
    tokenizer, texts = read_model(MODEL), odd_docs.select("text")
    library = language_model.sentencepiece.SentencePieceProcessor(model_proto=tokenizer)
    size, begin = library.get_piece_size(), library.bos_id()
    pieces = lambda w: library.encode(w.decode()) or [library.unk_id()]
    ids = [np.array([*[i for w in language_model.words_of(r.text or "") for i in pieces(w)], library.eos_id()]) for r in texts.collect()]
    counts = np.bincount(np.concatenate(ids), minlength=size)
    found = language_model.count_words(texts, tokenizer).where("kind = 'subword'").collect()
    assert {r.key: r["count"] for r in found} == {i: n for i, n in enumerate(counts.tolist()) if n}

    class_of = language_model.classes(counts)
    pairs = Counter((int(class_of[a]), int(class_of[b])) for t in ids for a, b in zip([begin, *t], t, strict=False))
    rows = language_model.count_classes(texts, tokenizer, class_of, 1.0).collect()
    got = Counter()
    for r in rows:
        if r.pair is not None:
            got[divmod(r.pair, language_model.CLASSES)] += r["count"]
    assert got == pairs
    # With a share of 1 every window of every text is drawn.
    windows = Counter(bytes(r.window) for r in rows if r.window is not None)
    assert windows == Counter(w.astype(np.int32).tobytes() for t in ids for w in AttentionModel.windows(t, begin))


def test_scores_mix_both_models_word_by_word():
    rng = np.random.default_rng(3)
    sizes, frequency = np.array([1, 3, 2, 1]), np.array([0.2, 0.0, 1e-9, 0.5])
    by_id = np.log10(rng.random(sizes.sum()))
    got = language_model.mixed_scores(by_id, sizes, frequency)
    chances = np.split(10**by_id, np.cumsum(sizes)[:-1])
    share = language_model.COMMON_SHARE
    assert np.allclose(got, [math.log10((1 - share) * math.prod(c) + share * f) for c, f in zip(chances, frequency, strict=True)])


def test_every_window_is_learnt_from(spark):
    # Made-up id sequences: the first course sees only rising ones, the rest of the windows fall.
    rising, falling = ([AttentionModel.windows((np.arange(144) * step + i) % 40 + 3, 1) for i in range(300)] for step in (1, -1))
    both = np.concatenate([*rising, *falling])
    start = train(np.concatenate(rising), np.bincount(both.ravel(), minlength=200), 1)
    rows = spark.createDataFrame([(bytearray(w.astype(np.int32).tobytes()),) for w in both], "window binary").repartition(3)
    learnt = language_model.learn_from_all(rows, start, 1)
    fresh = np.arange(217, 17, -1) % 40 + 3
    assert learnt.score([fresh], 1).mean() > start.score([fresh], 1).mean() + 0.05
    # Without windows nothing changes.
    assert language_model.learn_from_all(rows.where("false"), start, 1) is start


def test_gradients_tell_how_the_score_changes():
    rng = np.random.default_rng(5)
    texts = [rng.integers(2, 40, n) for n in (70, 5, 96)]
    start = train(np.zeros((0, CONTEXT + 1 + WINDOW), np.int64), np.ones(language_model.CLASSES), 1, np.ones(language_model.CLASSES**2))
    rows = np.concatenate([AttentionModel.windows(t, 1) for t in texts])
    targets = rows[:, CONTEXT + 1 :]
    wanted = np.where(targets == 1, -1, start.class_of[targets]).ravel()
    room = np.empty((2, len(rows), WINDOW, WINDOW + CONTEXT), np.float32)
    weights = {k: v + (0.3 * rng.normal(size=v.shape)).astype(np.float32) for k, v in start.weights.items()}
    grads = language_model._gradients(weights, start.class_of[rows[:, :-1]], wanted, room)
    loss = lambda w: -math.log(10) * AttentionModel(w, start.class_of, np.zeros(language_model.CLASSES)).score(texts, 1).mean()
    for name in language_model.SHAPES:
        slope = grads[name].reshape(weights[name].shape)
        step = (0.02 * slope / np.linalg.norm(slope)).astype(np.float32)
        change = loss(weights | {name: weights[name] + step}) - loss(weights | {name: weights[name] - step})
        assert math.isclose(change, 0.04 * np.linalg.norm(slope), rel_tol=0.03)


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no piece_bpe_32k.model")
def test_texts_are_cut_into_subwords_once(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 5)
    cut, real = [], language_model.with_subwords

    def watched(texts, tokenizer):
        cut.append(texts.columns[-1] != "__subwords")
        return real(texts, tokenizer)

    monkeypatch.setattr(language_model, "with_subwords", watched)
    tokenizer, found = read_model(MODEL), []
    for training in (F.col("doc_id") % 2 == 1, odd_docs.where("doc_id % 2 = 1")):
        out = with_scores(odd_docs, training, tokenizer, keep_text=False)
        assert "text" not in out.columns
        found.append(sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in out.collect()))
        assert sum(cut) == (1 if len(found) == 1 else 3)
    assert found[0] == found[1]
