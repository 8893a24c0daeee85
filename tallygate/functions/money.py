"""Column expressions for money. Amounts are always decimals, so sums and comparisons are exact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, instr, left, length, lit, trim, when

from tallygate.functions import ColumnOrName, to_column
from tallygate.functions.text import is_blank

# Default decimal scale for amounts, and the maximum scale a warehouse can be configured with.
CENTS = 2
MAX_DECIMALS = 8


def amount_type(scale: int = CENTS) -> str:
    """Return the decimal type for a single amount."""
    return f"decimal({16 + scale},{scale})"


def total_type(scale: int = CENTS) -> str:
    """Return the decimal type for a sum of amounts."""
    return f"decimal({26 + scale},{scale})"


AMOUNT, TOTAL = amount_type(), total_type()


def get_decimal_scale(df: DataFrame, column_name: str = "amount") -> int:
    """Return the scale of an amount column, with a minimum of `CENTS`."""
    return max(CENTS, getattr(df.schema[column_name].dataType, "scale", 0))


def is_malformed(text: ColumnOrName, scale: int = CENTS) -> Column:
    """Return true if an amount string is neither blank nor a plain decimal that needs no rounding.

    A cast alone would round 1.005 and accept 1e3.
    """
    pattern = (
        rf"\A *[+-]?(?:[0-9]{{1,16}}(?:\.[0-9]{{0,{scale}}})?|\.[0-9]{{1,{scale}}}) *\z"
    )
    return ~is_blank(text) & ~to_column(text).rlike(pattern)


def parse_amount(text: ColumnOrName, scale: int = CENTS) -> Column:
    """Parse a well-formed amount string as a decimal, treating blanks as 0."""
    decimal_type = amount_type(scale)
    return coalesce(to_column(text).try_cast(decimal_type), lit(0).cast(decimal_type))


def count_decimal_places(text: ColumnOrName) -> Column:
    """Count the digits after the decimal point in an amount string."""
    trimmed = trim(text)
    dot_pos = instr(trimmed, ".")
    return when(dot_pos > 0, length(trimmed) - dot_pos).otherwise(0)


def format_amount(amount: ColumnOrName, scale: ColumnOrName) -> Column:
    """Format an amount as a string with the number of decimal places used in the source data."""
    text = to_column(amount).cast("string")
    dot_pos = instr(text, ".")
    return left(
        text,
        when(to_column(scale) > 0, dot_pos + to_column(scale)).otherwise(dot_pos - 1),
    )


def round_to_amount(number: ColumnOrName) -> Column:
    """Round a float to cents, half away from zero. Null, NaN and out-of-range values become 0."""
    return when(F.abs(number) < 1e16, to_column(number)).otherwise(0).cast(AMOUNT)


def total(
    amount: ColumnOrName, condition: Column | None = None, scale: int = CENTS
) -> Column:
    """Sum the amounts that match an optional condition, returning 0 if there are none."""
    filtered_amount = (
        amount if condition is None else when(condition, to_column(amount))
    )
    return coalesce(F.sum(filtered_amount), lit(0)).cast(total_type(scale))
