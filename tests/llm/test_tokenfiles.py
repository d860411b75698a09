"""Exact round trips through the code and the files."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fiberlens.llm import tokenfiles


def test_code_lengths():
    # A classic case: without a limit the lengths are 1, 2, 3, 4, 5, 5.
    counts = np.array([0, 1, 1, 2, 4, 8, 16])
    assert tokenfiles.code_lengths(counts, 20).tolist() == [0, 5, 5, 4, 3, 2, 1]
    short = tokenfiles.code_lengths(counts, 3)
    assert short.max() == 3 and sum(2.0 ** -int(n) for n in short if n) == 1
    assert tokenfiles.code_lengths(np.array([0, 7])).tolist() == [0, 1] and not tokenfiles.code_lengths(np.zeros(3)).any()
    with pytest.raises(ValueError):
        tokenfiles.code_lengths(np.ones(9), 3)


@pytest.mark.parametrize("n", [1, 2, 255, 256, 257, 512, 5000])
def test_bits_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.01, n) ** 2, 40_000).astype(np.uint32)
    code = tokenfiles.canonical(tokenfiles.code_lengths(np.bincount(ids)))
    bits, positions = tokenfiles.pack(ids, code)
    assert len(positions) == -(-n // tokenfiles.BLOCK_TOKENS)
    assert (tokenfiles.unpack(bits, positions, n, tokenfiles.decoding_table(code)) == ids).all()


def test_files_round_trip(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.TOKENIZER)
    rng = random.Random(4)
    odd = ["Don't", "É", "é", "́x", "\x1cy", "a\tb", "x y", "12%", "日本", "<|endoftext|>", "İ", "ΟΔΟΣ", "", "'s", "w" * 3000]
    docs = [(i, " ".join(rng.choices(odd, k=rng.randint(0, 40))).replace(" x", "\nx"), i) for i in range(-5, 60)]
    docs += [(100, None, 0), (101, "", 0), (102, "long text " * 30_000, 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, start long").repartition(5)
    tokenfiles.write_tokens(frame, f"{scratch_dir}/out", path)
    rows = sorted(tokenfiles.read_tokens(spark, f"{scratch_dir}/out").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(i for i, _, _ in docs)
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = {i: t or "" for i, t, _ in docs}
    for r in rows:
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, tokenfiles.END_ID]
        assert (r.start, r.n_tokens) == (start, len(ids)) and np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


def test_words_match_the_tokenizer():
    """The short way for single words gives what the tokenizer gives."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.TOKENIZER)
    encoder, tokenizer, rng = tokenfiles._Encoder(path), Tokenizer.from_file(path), random.Random(5)
    latin = [c for c in map(chr, range(0x41, 0x180)) if c.isalpha()]
    words = ["".join(rng.choices(latin, k=rng.randint(1, 9))) + rng.choice(["", ".", ",", "?!", "'s"]) for _ in range(5000)]
    words += [*latin, *map(chr, range(0x21, 0x250)), "ﬁ", "ſ", "STRASSE", "Straße"]
    ids, n = encoder.ids(words, 2)
    ends = np.cumsum(n)
    for word, begin, end in zip(words, ends - n, ends, strict=True):
        assert ids[begin : end - 1].tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_words_in_use_stay_known(monkeypatch):
    """A common word is encoded once, in all its forms, however many rare ones pass by."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.TOKENIZER)
    encoder, tokenizer, as_bytes, made = tokenfiles._Encoder(path), Tokenizer.from_file(path), tokenfiles._as_bytes, []
    monkeypatch.setattr(tokenfiles, "REMEMBERED_BYTES", 20_000)
    monkeypatch.setattr(tokenfiles, "_as_bytes", lambda ids: made.append(list(ids)) or as_bytes(ids))
    rng = random.Random(6)
    for _ in range(50):
        text = " ".join(["Fibre", "fibre,", *("".join(rng.choices("abcdefgh", k=9)) for _ in range(20)), "FIBRE%%"])
        ids, _ = encoder.ids([text], 2)
        assert ids[:-1].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert made.count(tokenizer.encode("fibre", add_special_tokens=False).ids) == 1


@pytest.mark.parametrize("text", ["H\u0331 A\u030a. Ab", "<|EndOfText|> Ab", "<|endoftext|>Ab, AB", "Don'T, 'S. x'.", "", " \n"])
def test_capitals(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.TOKENIZER)
    ids, n = tokenfiles._Encoder(path).ids(["A", text, "b."], 2)
    expected = [[*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, 2] for t in ("A", text, "b.")]
    assert ids.tolist() == sum(expected, []) and n.tolist() == [*map(len, expected)]


def test_empty_table(spark):
    assert tokenfiles.tokens_of(spark.createDataFrame([], "doc_id long, text string")).count() == 0
