"""Preference pairs against a plain-Python version. All turns are made up."""

import random

from fiberlens.llm import preferences


def plain(good, bad):
    show = lambda turns: "".join(f"<|{r or ''}|>\n{t or ''}<|end|>\n" for r, t in turns)
    n = 0
    while n < min(len(good), len(bad)) and [x or "" for x in good[n]] == [x or "" for x in bad[n]]:
        n += 1
    trained = lambda turns: [f"{t or ''}<|end|>\n" for r, t in turns if r == "assistant"]
    return n, show(good[:n]), show(good[n:]), trained(good[n:]), show(bad[n:]), trained(bad[n:])


def test_matches_plain_version(spark):
    rng = random.Random(9)
    turn = lambda k: (["user", "assistant"][k % 2], rng.choice(["yes", "no", "é日", "", None, "long " * 50]))
    cases = {}
    for pair in range(60):
        shared = [turn(k) for k in range(rng.choice([0, 1, 3, 200]))]
        cases[pair] = tuple(shared + [turn(len(shared) + k) for k in range(rng.randint(0, 4))] for _ in range(2))
    cases[100] = ([("user", "a"), (None, None)], [])
    rows = [(p, side == 0, k, r, t, 0) for p, pair in cases.items() for side in (0, 1) for k, (r, t) in enumerate(pair[side])]
    rows += [*rows[:50], (None, True, 0, "user", "x", 0), (1, None, 0, "user", "x", 0)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "pair_id long, chosen boolean, turn long, role string, text string, prompt int")
    got = {r.pair_id: r for r in preferences.preference_pairs(frame).collect()}
    assert set(got) == {p for p, pair in cases.items() if pair[0] or pair[1]}
    for p, r in got.items():
        cut = lambda text, spans: [text[s.start : s.end] for s in spans]
        found = (r.n_shared, r.prompt, r.chosen, cut(r.chosen, r.chosen_spans), r.rejected, cut(r.rejected, r.rejected_spans))
        assert found == plain(*cases[p]), p
    assert preferences.preference_pairs(frame.limit(0)).count() == 0
