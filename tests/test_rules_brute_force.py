"""The typing and tax id rules against plain-Python versions of the same rules, over
thousands of random dirty strings (made up for the test) evaluated in one Spark job."""

from __future__ import annotations

import decimal
import random
import re

from fiberlens.functions import format_tax_id, lenient_decimal, lenient_int, pad_tax_id, tax_id_problem

_ALPHABET = "0123456789" * 4 + " +-.,xK k"


def _random_texts(n: int, seed: int = 11) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        size = rng.choice([0, 1, 2, 3, 5, 8, 10, 11, 12])
        out.append("".join(rng.choice(_ALPHABET) for _ in range(size)))
    out += ["2147483647", "2147483648", "-2147483648", "-2147483649", "9999.99999", "10000.0", "-0.5"]
    return out


def _int_rule(x: str):
    m = re.fullmatch(r"([+-]?[0-9]+)([.][0-9]*)?", x.strip(" "))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def _decimal_rule(x: str):
    t = x.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+([.][0-9]+)?", t):
        return None
    with decimal.localcontext() as ctx:
        ctx.prec = 80
        v = decimal.Decimal(t).quantize(decimal.Decimal(1).scaleb(-20), rounding=decimal.ROUND_HALF_UP)
        return v if abs(v) < 10**4 else None


def _pad_rule(x: str) -> str:
    return ("0" * 10 + x)[-10:]


def _display_rule(p: str):
    body = p[:9]
    return f"{int(body)}-{p[9]}" if re.fullmatch(r"[0-9]{9}", body) else None


def _check_char(digits: str) -> str:
    total = sum(int(d) * (2 + i % 6) for i, d in enumerate(reversed(digits)))
    r = 11 - total % 11
    return "0" if r == 11 else "K" if r == 10 else str(r)


def _problem_rule(x: str):
    if not re.fullmatch(r"[0-9]{1,9}[0-9K]", x):
        return "format"
    return None if _check_char(x[:-1]) == x[-1] else "check"


def test_rules_match_plain_python(spark):
    texts = _random_texts(3000)
    df = spark.createDataFrame([(t,) for t in texts], "x string").select(
        "x",
        lenient_int("x").alias("i"),
        lenient_decimal("x").alias("d"),
        pad_tax_id("x").alias("p"),
        format_tax_id(pad_tax_id("x")).alias("f"),
        tax_id_problem("x").alias("q"),
    )
    mismatches = []
    for row in df.collect():
        x = row["x"]
        expected = (_int_rule(x), _decimal_rule(x), _pad_rule(x), _display_rule(_pad_rule(x)), _problem_rule(x))
        got = (row["i"], row["d"], row["p"], row["f"], row["q"])
        if got != expected:
            mismatches.append((x, got, expected))
    assert not mismatches, mismatches[:5]
