"""Exact monetary arithmetic and floating-point comparisons.

Tables store amounts as doubles. Sums are computed in integer millionths ("micros"), so they don't depend on row order
and offsetting amounts sum to exactly zero.
"""

_LOW_BITS = 20
TOLERANCE = 1e-6


def to_micros(amount: str) -> str:
    """Convert an amount to micros. Only amounts too large to scale exactly as doubles use the slower decimal cast."""
    return f"IF(abs({amount}) < 1e9, bigint(rint({amount} * 1e6)), bigint(CAST({amount} AS decimal(19, 6)) * 1000000))"


def to_cents(micros: str) -> str:
    """Convert micros to integer cents, rounding half to even."""
    return f"bigint(rint(({micros}) / 1e4))"


def money_sum(micros: str) -> str:
    """Build an aggregate that sums ``micros`` and returns the total in currency units.

    The high and low bits are summed separately. A single 64-bit sum would overflow on a high-volume account, and a
    high-precision decimal sum is several times slower.
    """
    high = f"sum(shiftright({micros}, {_LOW_BITS}))"
    low = f"sum(({micros}) & {2**_LOW_BITS - 1})"
    return f"(({high} * {2**_LOW_BITS}D + {low}) / 1e6)"


def to_decimal(amount: str) -> str:
    """Cast an amount to an exact decimal. Slower than micros, but wide enough for totals that could overflow them."""
    return f"CAST({amount} AS decimal(32, 6))"


def round_money(amount: str) -> str:
    """Round to six decimal places to remove floating-point error from a sum or difference of a few amounts."""
    return f"(rint(({amount}) * 1e6) / 1e6)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null if the denominator is zero or null."""
    return f"try_divide({numerator}, {denominator})"


def is_finite(number: str) -> str:
    """Check that a number is not null, NaN or infinite."""
    return f"coalesce(abs({number}) < double('Infinity'), FALSE)"


def differs(left: str, right: str, tolerance: float = TOLERANCE) -> str:
    """Check whether two numbers differ by more than ``tolerance``, or exactly one of them is null."""
    return f"coalesce(abs({left} - {right}) > {tolerance}, ({left} IS NULL) != ({right} IS NULL))"
