"""Spelling variants of a corpus' words: words one letter apart, and the common form of each.

Words are arranged by how often each group of letters occurs in them. One inserted, deleted
or replaced letter adds at most one to one group's count and takes at most one from
another's. A search for the words near a given one therefore follows these counts down a
trie, group by group, and may spend one surplus and one deficit on the way. The words at the
leaves it reaches are verified letter by letter.

The top of the trie, a few coarse groups, deals the words into cells over the cluster: each
word also goes to the cells that one surplus and one deficit can reach. Cells that would
hold too many words get more coarse groups. Within a cell all words are equally long.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiberlens.workspace import checkpoint_root

#: Letters and occurrences of a word at least, and how many times as frequent its form is.
LEAST_LETTERS, LEAST_COUNT, FORM_RATIO = 7, 2, 10
#: Words of a cell at most, as long as more coarse groups can split it.
CELL_WORDS = 50_000
#: Groups of letters, the coarse ones at most and the fine ones.
GROUPS = 26
#: Ways through the trie that are followed at once.
FRONTIER = 500_000

#: Letters that the coarse groups tell apart; all others count as the first group's.
_LETTERS = [chr(c) for c in (*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC0, 0x250))]


def long_words(text: Column, least: int = LEAST_LETTERS) -> Column:
    """The runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) of at least ``least`` letters
    in a text, A-Z lower-cased; none for null."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda w: F.translate(w, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _coarse(word: Column, groups: int) -> Column:
    """How many letters of each coarse group a word has."""
    others = [F.length(word) - F.length(F.translate(word, "".join(c for c in _LETTERS if ord(c) % groups == k), "")) for k in range(1, groups)]
    return F.array(F.length(word) - sum(others, F.lit(0)), *others)


def _steps(groups: int) -> list[list[int]]:
    """The changes of the coarse counts that one surplus and one deficit allow, but one of
    each two opposite ones: each pair of words need meet only once."""
    changes = [(k, None) for k in range(groups)] + [(None, k) for k in range(groups)] + list(permutations(range(groups), 2))
    steps = [[(k == plus) - (k == minus) for k in range(groups)] for plus, minus in changes]
    return [[0] * groups] + [s for s in steps if s > [0] * groups]


def _letters(words: pa.Array) -> np.ndarray:
    """Code points of equally long words, a row each."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    """How many letters of each fine group the words have."""
    rows = np.repeat(np.arange(len(letters)), letters.shape[1])
    flat = np.bincount(rows * GROUPS + letters.ravel() % GROUPS, minlength=len(letters) * GROUPS)
    return flat.reshape(-1, GROUPS)


class Trie:
    """Words by the counts of one letter group after the other. A level is a sorted array
    with a key for each node: the parent's number and the count."""

    def __init__(self, counts: np.ndarray) -> None:
        self.order = np.argsort(-counts.var(axis=0), kind="stable")  # groups that tell most words apart come first
        self.span, self.levels = int(counts.max()) + 3, []
        node = np.zeros(len(counts), np.int64)
        for group in self.order:
            keys, node = np.unique(node * self.span + counts[:, group] + 1, return_inverse=True)
            self.levels.append(keys)
        self.words = np.argsort(node, kind="stable")
        self.first = np.r_[0, np.cumsum(np.bincount(node))]

    def search(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a row of ``counts`` and a word that differ by a surplus and a deficit of
        one at most. Depth first: a frontier that grows too large is halved, and one half
        waits until the other has reached the leaves."""
        start = np.arange(len(counts))
        waiting = [(0, start, np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int8))]
        while waiting:
            level, query, node, spent = waiting.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                waiting += [(level, query[half:], node[half:], spent[half:]), (level, query[:half], node[:half], spent[:half])]
                continue
            if level == len(self.levels):
                n = self.first[node + 1] - self.first[node]
                at = np.repeat(self.first[node] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                yield np.repeat(query, n), self.words[at]
                continue
            keys = self.levels[level]
            wanted = node * self.span + np.minimum(counts[query, self.order[level]], self.span - 2) + 1
            found = []
            for step, budget in ((0, 0), (1, 1), (-1, 2)):
                able = slice(None) if not step else np.flatnonzero(spent & budget == 0)
                key = wanted[able] + step
                child = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                hit = keys[child] == key
                found.append((query[able][hit], child[hit], spent[able][hit] | budget))
            waiting.append((level + 1, *(np.concatenate(c) for c in zip(*found, strict=True))))


def _one_apart(some: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether rows of code points differ by exactly one letter."""
    if some.shape[1] == other.shape[1]:
        return (some != other).sum(axis=1) == 1
    short, long = sorted((some, other), key=lambda letters: letters.shape[1])
    differ = np.ones((len(short), 1), bool)
    before = np.hstack([short != long[:, :-1], differ]).argmax(axis=1)
    after = np.hstack([(short != long[:, 1:])[:, ::-1], differ]).argmax(axis=1)
    return before + after >= short.shape[1]


def _near_in_cell(cell: pa.Table) -> pa.Table:
    """For the words of one cell (word, n, home) that have near ones there: how many, and the
    most frequent of those. Pairs without a word at home belong to other cells."""
    words, n = cell["word"].combine_chunks(), cell["n"].to_numpy()
    home, length = cell["home"].to_numpy(), pc.utf8_length(words).to_numpy()
    pairs = [np.zeros((2, 0), np.int64)]
    if home.any():
        own = np.flatnonzero(home)
        own_letters = _letters(words.take(pa.array(own)))
        trie = Trie(_counts(own_letters))
        for away in (False, True):
            for size in np.unique(length[home != away]):
                asked = np.flatnonzero((length == size) & (home != away))
                letters = _letters(words.take(pa.array(asked)))
                for query, found in trie.search(_counts(letters)):
                    once = slice(None) if away else query < found
                    query, found = query[once], found[once]
                    for k in range(0, len(query), FRONTIER):
                        q, f = query[k : k + FRONTIER], found[k : k + FRONTIER]
                        near = _one_apart(letters[q], own_letters[f])
                        pairs.append(np.stack([asked[q[near]], own[f[near]]]))
    one, other = np.hstack(pairs)
    word, near = np.r_[one, other], np.r_[other, one]
    rank = np.empty(len(words), np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[near], -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(word) else word
    take = lambda rows: words.take(pa.array(rows, pa.int64()))
    return pa.table({
        "word": take(word[first]), "n_near": np.diff(np.r_[first, len(word)]), "near": take(near[first]), "near_n": n[near[first]],
    })


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """Per word of ``words`` (word, n; each word once) that has words one letter apart: word,
    n_near, how many, and near and near_n, the most frequent of them (of several, the first
    by code point) and its n."""
    groups = 2
    while groups < GROUPS and (words.groupBy(_coarse(F.col("word"), groups)).count().agg(F.max("count")).first()[0] or 0) > cell_words:
        groups += 1
    steps = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in _steps(groups)))).alias("step")
    sent = words.select("word", "n", _coarse(F.col("word"), groups).alias("counts"), steps).select(
        "word", "n", F.forall("step", lambda s: s == 0).alias("home"), F.zip_with("counts", "step", lambda c, s: c + s).alias("cell")
    )
    found = sent.groupBy("cell").applyInArrow(_near_in_cell, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, root) with each root replaced by the last one that can be reached.
    Each round doubles the distance, and forms grow in frequency, so there are few."""
    moved = 1
    while moved:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        forms, moved = step.select("word", "root"), step.where("moved").count()
    return forms


def variants(occurrences: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """The words of ``occurrences`` (word) of enough letters and occurrences, once each: word,
    form, root, n, n_near and form_n. Words are near if one inserted, deleted or replaced
    letter tells them apart. A word's form is its most frequent near word, the first by code
    point of several, if that occurs at least ``ratio`` times as often; else null. The root is
    the last form on the way from form to form, or the word itself. Null words don't count."""
    checkpoint_root(occurrences.sparkSession)
    words = occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = words.where(F.col("n") >= least_count).checkpoint()
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = near.select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")
    ).checkpoint()
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
