"""Scalar and aggregate column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: str | Column, floating: bool = True) -> Column:
    """True when the value is neither null nor (for doubles) NaN.

    Infinity and negative values count as present: the cleaning step only
    removes missing measures, it does not range-check them.
    """
    c = _col(c)
    if not floating:
        return c.isNotNull()
    return c.isNotNull() & ~F.isnan(c)


def is_finite(c: str | Column) -> Column:
    """True for a number that is neither NaN (which sorts above infinity) nor infinite."""
    return F.abs(_col(c)) < F.lit(float("inf"))


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into null so that aggregates skip it as a missing value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round2(c: str | Column) -> Column:
    """Round to two places, halves to the even neighbour after scaling by 100.

    This is the familiar array-library rule (0.125 -> 0.12, 1.015 -> 1.01),
    not SQL's half-up ``round``.  Adding 0.0 turns a negative zero into zero.
    """
    return F.rint(_col(c) * 100.0) / 100.0 + F.lit(0.0)


def label2(c: str | Column) -> Column:
    """Two-decimal text of ``round2(c)``, e.g. '12.30' or '-0.50'; no grouping."""
    return F.format_string("%.2f", round2(c))


def month_abbr(month: str | Column) -> Column:
    """English three-letter month name, 'Jan' to 'Dec', for a month number."""
    return F.monthname(F.make_date(F.lit(2000), _col(month), F.lit(1)))


def period_label(year: str | Column, month: str | Column) -> Column:
    """'YYYY-MM' with a zero-padded month."""
    return F.format_string("%d-%02d", _col(year), _col(month))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over the rows where both values are present.

    NaN counts as missing.  The result is null when fewer than two complete
    rows exist or either side is constant (Spark's ``corr`` raises a division
    by zero there under ANSI mode).  The ``regr_*`` aggregates are mergeable
    central-moment sums, so the expression partially aggregates before any
    shuffle.
    """
    xn, yn = nan_to_null(x), nan_to_null(y)
    sxy = F.regr_sxy(yn, xn)
    sxx = F.regr_sxx(yn, xn)
    syy = F.regr_syy(yn, xn)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def normal_chance(z: str | Column) -> Column:
    """How likely a standard normal value is at least as far from 0 as ``z``.

    This is erfc(x) at x = abs(z) / sqrt(2): by the power series of erf below 2, by the
    continued fraction of erfc from there on, each worked out from its last term.
    """
    x = F.abs(_col(z)) / F.sqrt(F.lit(2.0))
    last_first = F.sequence(F.lit(100), F.lit(1))
    series = F.aggregate(last_first, F.lit(1.0), lambda v, n: 1.0 + v * 2.0 * x * x / (2 * n + 1))
    fraction = F.aggregate(last_first, x, lambda v, n: x + n / 2 / v)
    scale = F.exp(-x * x) / F.sqrt(F.pi())
    return F.when(x < 2, 1 - 2 * x * scale * series).when(x >= 2, scale / fraction)


def first_failing(columns: list[tuple[str, bool]]) -> Column:
    """Name of the first column (in the given order) that is null or NaN.

    ``columns`` pairs a column name with whether it is floating point.  Null
    when every column is present.
    """
    return F.coalesce(*[F.when(~is_present(name, fl), F.lit(name)) for name, fl in columns])


def trim_space(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


URI_TRIPLE_SLASH = r"^([A-Za-z][A-Za-z0-9+.\-]*):///"


def normal_uri(c: str | Column) -> Column:
    """A path column with 'scheme:///x' written as 'scheme:/x' (the same file)."""
    return F.regexp_replace(_col(c), URI_TRIPLE_SLASH, "$1:/")


def read_file_path(c: str | Column = "_metadata.file_path") -> Column:
    """The plain path of the file a row was read from; Spark gives it percent-encoded."""
    # decoding costs more than reading a line, and few paths need it; doubled slashes only follow a scheme
    path = F.replace(_col(c), F.lit(":///"), F.lit(":/"))
    return F.when(F.contains(path, F.lit("%")), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)


def file_name(path: str | Column) -> Column:
    """Last segment of a path or URI."""
    return F.substring_index(_col(path), "/", -1)


def normal_dir(directory: str) -> str:
    """A folder given as text, in the form ``parent_dir`` produces."""
    import re

    d = directory.rstrip("/")
    return re.sub(URI_TRIPLE_SLASH, r"\1:/", d)
