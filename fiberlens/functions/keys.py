"""Column expressions that type and normalise the identifiers the sources deliver.

All of them are native Spark expressions, so they stay inside whole-stage codegen and
never raise on dirty input: a value that cannot be typed becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed integer, optionally followed by '.' and a fraction to drop.
_INT_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
# A plain decimal number: optional sign, digits, optional '.' and digits.
_DECIMAL_TEXT = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# A well-formed tax id: 1 to 9 digits and one check character.
_TAX_ID_TEXT = r"^[0-9]{1,9}[0-9K]\z"

COORDINATE_TYPE = "decimal(24,20)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_key(c: Column | str) -> Column:
    """Strip surrounding spaces from a text id."""
    return F.trim(_col(c))


def lenient_int(c: Column | str) -> Column:
    """Type text as int the way the inventory is read: spaces trimmed, a fraction after
    '.' dropped ('007' -> 7, '7.9' -> 7); anything else, or a value outside int range,
    becomes NULL."""
    digits = F.regexp_extract(F.trim(_col(c)), _INT_TEXT, 1)
    return digits.try_cast("int")


def lenient_decimal(c: Column | str, data_type: str = COORDINATE_TYPE) -> Column:
    """Type a coordinate as decimal(24,20); NULL unless a plain decimal number that fits
    (at most four integer digits)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(data_type))


def pad_tax_id(c: Column | str, width: int = 10) -> Column:
    """The last ``width`` characters of ``width`` zeros followed by the id as stored.

    Neither trims nor changes case; '' becomes all zeros and NULL stays NULL. Unlike
    ``lpad`` this keeps the last characters of an over-long id.
    """
    return F.substring(F.concat(F.lit("0" * width), _col(c)), -width, width)


def format_tax_id(c: Column | str) -> Column:
    """Display form of a padded tax id: the first nine characters as a number without
    leading zeros, '-', then the tenth character. NULL when those nine are not all ASCII
    digits. The check character is not validated."""
    tax10 = _col(c)
    body = F.substring(tax10, 1, 9)
    return F.when(
        body.rlike("^[0-9]{9}$"),
        F.concat(body.cast("long").cast("string"), F.lit("-"), F.substring(tax10, 10, 1)),
    )


def premises_key(address: Column | str, unit: Column | str) -> Column:
    """Text key of a premises: address id then unit id with no separator; NULL if
    either is NULL. Different premises can share a key, e.g. (1, 23) and (12, 3)."""
    return F.concat(_col(address).cast("string"), _col(unit).cast("string"))


def tax_id_check_char(digits: Column | str) -> Column:
    """Modulo-11 check character of a run of digits (NULL unless 1 to 9 digits).

    Digits are weighted from the right by 2, 3, 4, 5, 6, 7 and then again from 2;
    r = 11 - (sum mod 11) gives '0' for 11, 'K' for 10 and the digit r otherwise.
    """
    d = _col(digits)
    rev = F.reverse(d)
    total = F.lit(0)
    for i in range(9):
        weight = 2 + i % 6
        ch = F.substring(rev, i + 1, 1)
        total = total + F.when(F.length(rev) > i, ch.cast("int") * weight).otherwise(0)
    r = F.lit(11) - total % 11
    check = F.when(r == 11, "0").when(r == 10, "K").otherwise(r.cast("string"))
    return F.when(d.rlike("^[0-9]{1,9}$"), check)


def tax_id_problem(c: Column | str) -> Column:
    """'format' for an id that is not 1-9 digits plus a check character, 'check' for a
    well-formed id whose check character is wrong, NULL for a valid id."""
    tax = _col(c)
    well_formed = tax.rlike(_TAX_ID_TEXT)
    n = F.length(tax)
    body = F.substring(tax, F.lit(1), n - 1)
    last = F.substring(tax, n, F.lit(1))
    return F.when(~well_formed, F.lit("format")).when(
        tax_id_check_char(body) != last, F.lit("check")
    )
