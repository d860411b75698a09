"""Mixtures whose targets can be checked by adding up."""

import random

import numpy as np
import pytest

from fiberlens.llm import mixing

WORDS = {"a": ["red", "blue", "green"], "b": ["one", "two", "three"], "c": ["up", "down"]}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        name = "a" if i % 10 < 7 else "b" if i % 10 < 9 else "c"
        other = rng.choice([name, name, "b"])
        words = rng.choices(WORDS[name], k=rng.randint(5, 60)) + rng.choices(WORDS[other], k=rng.randint(0, 20))
        rows.append((i, " ".join(words), name, "x"))
    rows += [(700, None, None, "x"), (701, "", "a", "x"), (702, "unseen", None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, domain string, rate string").repartition(3).cache()


@pytest.mark.parametrize("weights", [[0.5, 0.3, 0.2], [0.2, 0.2, 0.6], [1, 1, 1]])
def test_expected_tokens_match_targets(corpus, weights):
    model = mixing.learn_domains(corpus, ["a", "b", "c"])
    rows = mixing.mix(corpus, model, weights).collect()
    assert len(rows) == corpus.count()
    shares, tokens = np.array([r.shares for r in rows]) / mixing.STEPS, np.array([r.n_tokens for r in rows])
    rates, copies = np.array([r.rate for r in rows]), np.array([r.copies for r in rows])
    assert np.allclose(shares.sum(axis=1), 1) and (rates >= 0).all() and (np.abs(copies - rates) < 1).all()
    for chosen, error in ((rates, 1e-3), (copies, 0.05)):
        got = (shares * (tokens * chosen)[:, None]).sum(axis=0)
        assert np.allclose(got / got.sum(), np.array(weights) / sum(weights), atol=error)
    right = [np.argmax(r.shares) == "abc".index(r.domain) for r in rows if r.doc_id < 600]
    assert np.mean(right) > 0.9


def test_a_missed_target_is_told(corpus):
    model = mixing.learn_domains(corpus, ["a", "b", "c"])
    only_a = corpus.where("doc_id < 600 and domain = 'a' and text not rlike 'one|two|three'")
    with pytest.warns(UserWarning, match="misses a target"):
        assert mixing.mix(only_a, model, [1, 1, 1]).count() == only_a.count()
    with pytest.raises(ValueError, match="misses a target by 3"):
        mixing.mix(only_a, model, [1, 1, 1], most_gap=0.1)


def test_zero_share_and_empty_table(corpus):
    model = mixing.learn_domains(corpus, ["a", "b", "c"])
    rows = mixing.mix(corpus, model, [0.5, 0.5, 0.0], total=5000.0).collect()
    sure = [r for r in rows if r.shares[2] == mixing.STEPS]
    assert sure and all(r.rate < 0.05 for r in sure)
    empty = corpus.limit(0)
    assert mixing.mix(empty, mixing.learn_domains(empty, ["a", "b"]), [1, 1]).count() == 0
