"""Measure hygiene and the exact rounded mean used by the alert rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact arithmetic on decimal forms, up to 10^20 with 18 decimals; a group with
# anything beyond that range falls back to double arithmetic.
EXACT_DECIMAL = "decimal(38,18)"


def finite(x: Column) -> Column:
    """``x`` when it is a real number: not null, not NaN and not infinite."""
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def not_nan(x: Column) -> Column:
    """``x`` unless it is NaN."""
    return F.when(~F.isnan(x), x)


def rounded_mean(x: Column, digits: int = 1) -> Column:
    """Aggregate: mean of the finite values of ``x`` rounded half away from zero.

    The mean is computed exactly on the values' decimal forms, so that a
    mean of 30.05 rounds to 30.1 as written, not to the nearest binary
    double.  Values too large for the exact decimal type make the group fall
    back to double arithmetic.
    """
    value = finite(x)
    exact = value.try_cast(EXACT_DECIMAL)
    return F.when(
        F.count(value) == F.count(exact),
        F.coalesce(F.round(F.try_avg(exact), digits).cast("double"), F.round(F.avg(value), digits)),
    ).otherwise(F.round(F.avg(value), digits))


def plain_mean(x: Column) -> Column:
    """Aggregate: unrounded mean of the finite values of ``x``."""
    return F.avg(finite(x))


MEAN_PARTS = ("n", "n_exact", "exact", "total")


def mean_parts(x: Column, name: str) -> list[Column]:
    """Aggregates from which ``mean_of_parts`` forms the mean, and which can be added up over groups first."""
    value = finite(x)
    exact = value.try_cast(EXACT_DECIMAL)
    parts = F.count(value), F.count(exact), F.try_sum(exact), F.sum(value)
    return [part.alias(f"{name}_{kind}") for part, kind in zip(parts, MEAN_PARTS, strict=True)]


def added_parts(name: str) -> list[Column]:
    """Aggregates that add up the parts of several groups; a group whose exact sum is too large leaves none."""
    added = []
    for kind in MEAN_PARTS:
        part = F.col(f"{name}_{kind}")
        total = F.try_sum(part) if kind == "exact" else F.sum(part)
        if kind == "exact":
            total = F.when(F.count_if(part.isNull() & (F.col(f"{name}_n_exact") > 0)) == 0, total)
        added.append(total.alias(f"{name}_{kind}"))
    return added


def mean_of_parts(n: Column, n_exact: Column, exact: Column, total: Column, digits: int = 1) -> Column:
    """The mean that ``rounded_mean`` gives for the same values; null without any."""
    n = F.when(n > 0, n)
    rounded = F.round(total / n, digits)
    return F.when(n == n_exact, F.coalesce(F.round(exact / n, digits).cast("double"), rounded)).otherwise(rounded)
