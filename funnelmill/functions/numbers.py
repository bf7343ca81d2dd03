"""Small numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Euclid's algorithm terminates within this many steps for any two 64-bit integers.
_MAX_GCD_STEPS = 92


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    denominator = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(denominator > 0, F.try_divide(numerator, denominator)).otherwise(0.0)


def log_scale_bin(value: Column, resolution: int) -> Column:
    """Return an order-preserving log-scale bin index. Each bin has a relative width of about ``1 / resolution``.

    The number of non-empty bins grows with the logarithm of the value range, not with the row count.
    """
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)


def array_lower_median(values: Column) -> Column:
    """Return the lower median of a small array (ascending rank ceil(n / 2)), or null if it is empty."""
    return F.get(F.sort_array(values), F.shiftright(F.size(values) - 1, 1))


def array_median(values: Column) -> Column:
    """Return the median of a small array, or null if it is empty. Even lengths average the two middle values."""
    return (
        array_lower_median(values)
        + F.get(F.sort_array(values), F.shiftright(F.size(values), 1))
    ) / 2


def array_gcd(values: Column) -> Column:
    """Return the greatest common divisor of an array of positive 64-bit integers."""

    def euclid_step(pair: Column, _: Column) -> Column:
        return F.when(pair[1] == 0, pair).otherwise(F.array(pair[1], pair[0] % pair[1]))

    def gcd(left: Column, right: Column) -> Column:
        return F.aggregate(
            F.array_repeat(F.lit(0), _MAX_GCD_STEPS), F.array(left, right), euclid_step
        )[0]

    return F.aggregate(values, F.lit(0).cast("long"), gcd)
