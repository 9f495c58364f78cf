"""Exact monetary sums that are independent of row order and rounded only once.

Prices arrive as doubles and are interpreted as their printed decimal value. Each line amount is split into
three parts because no single type has enough range and precision:

* `cents`: whole cents, as a 38-digit decimal. For nearly all lines this is the only nonzero part.
* `subcents`: the remainder for prices that are not whole cents, multiplied using decimal arithmetic.
* `vast`: the amount for prices too large to have cent precision, as a double scaled down to avoid overflow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_PART_COLUMNS = ["cents", "subcents", "vast"]

OVERFLOW_PRICE_THRESHOLD = "1e16"
OVERFLOW_SCALE = "pow(2, 128)"

# Below this limit, a double unchanged by rounding to cents or mills also prints as that exact decimal.
FAST_PATH_PRICE_LIMIT = "1e12"


def money_parts_sql(
    amount: str, multiplier: str = "1", places: int = 2
) -> dict[str, str]:
    """Build SQL for the `MONEY_PART_COLUMNS` of double `amount` times integer `multiplier`. Null if either is null."""
    unit = 10**places
    is_fast_path = f"rint({amount} * {unit}) / {unit} = {amount} AND abs({amount}) < {FAST_PATH_PRICE_LIMIT}"
    is_overflow = f"abs({amount}) >= {OVERFLOW_PRICE_THRESHOLD}"
    whole_cents = f"if({is_fast_path}, bigint(rint({amount} * {unit})), if({is_overflow}, 0, bigint({amount}) * {unit}))"
    # Each cast uses the largest decimal scale that the price's magnitude allows.
    high_scale, low_scale = (
        f"cast(cast({amount} AS decimal(38, {scale})) % 1 AS decimal(27, 27))"
        for scale in (27, 20)
    )
    fraction = f"cast(if(abs({amount}) < 1, {high_scale}, {low_scale}) * {unit} AS decimal(27, {27 - places}))"
    return {
        "cents": f"cast({whole_cents} AS decimal(19, 0)) * ({multiplier})",
        "subcents": f"cast(if({is_fast_path} OR {is_overflow}, 0BD, {fraction}) * ({multiplier}) AS decimal(38, 18))",
        "vast": f"if({is_overflow}, {amount} / {OVERFLOW_SCALE}, 0 * {amount}) * ({multiplier})",
    }


def rounded_cents_sql(cents: str = "cents", subcents: str = "subcents") -> str:
    """Build SQL that rounds summed parts to whole cents as a decimal. Ties round away from zero."""
    floor_cents = f"{cents} + floor({subcents})"
    remainder = f"pmod({subcents}, 1)"
    return f"({floor_cents} + int({remainder} > 0.5 OR {remainder} = 0.5 AND {floor_cents} >= 0))"


def cents_to_amount(whole_cents: str, vast: str = "vast", places: int = 2) -> Column:
    """Combine the result of `rounded_cents_sql` and the summed overflow part (`vast`) into the nearest double."""
    return expr(
        f"double(({whole_cents}) * {10**-places}) + ({vast}) * {OVERFLOW_SCALE}"
    )


def money_total(
    cents: str = "cents",
    subcents: str = "subcents",
    vast: str = "vast",
    places: int = 2,
) -> Column:
    """Combine summed parts into a total amount, rounded half up."""
    return cents_to_amount(rounded_cents_sql(cents, subcents), vast, places)


def money_sum(amount: str, multiplier: str = "1", places: int = 2) -> Column:
    """Sum `multiplier * amount` exactly, skipping nulls, and round once. Returns null if there are no values."""
    return money_total(
        *(
            f"sum({part})"
            for part in money_parts_sql(amount, multiplier, places).values()
        ),
        places,
    )


def line_revenue() -> Column:
    """Sum quantity times unit price over lines where both are non-null. Excludes freight."""
    return money_sum("unit_price", "quantity")


def line_revenue_parts() -> list[Column]:
    """Return the unrounded partial sums of `line_revenue` for further aggregation."""
    return [
        expr(f"sum({part}) AS {name}")
        for name, part in money_parts_sql("unit_price", "quantity").items()
    ]


def sum_revenue_parts() -> Column:
    """Sum the columns produced by `line_revenue_parts` and round the total."""
    return money_total(*(f"sum({name})" for name in MONEY_PART_COLUMNS))
