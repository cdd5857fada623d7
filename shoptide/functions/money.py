"""Exact decimal arithmetic on monetary amounts. Null amounts and quantities are treated as 0."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from shoptide.schemas import TOTAL_TYPE

# A pro rata allocation function: (paid, part, whole) -> allocated amount.
Share = Callable[[str, str, str], Column]


def line_value(price: str = "order_price", quantity: str = "sku_num") -> Column:
    """Compute the line amount as price times quantity."""
    return expr(f"coalesce(cast({price} * {quantity} AS {TOTAL_TYPE}), 0)")


def total(amount: str) -> Column:
    """Sum an amount across rows."""
    return expr(f"coalesce(cast(sum({amount}) AS {TOTAL_TYPE}), 0)")


def total_units(quantity: str = "sku_num") -> Column:
    """Sum a quantity across rows."""
    return expr(f"coalesce(sum({quantity}), 0)")


def whole_unit_share(paid: str, part: str, whole: str) -> Column:
    """Compute ``paid * part / whole``, rounded half up to three decimals and then truncated to whole units.

    For example, 32.9996 becomes 33 and 32.99 becomes 32. Return 0 if ``whole`` is zero.
    """
    sign = _sign_sql(paid, part, whole)
    # Negative shares round ties toward zero, so their rounding offset must be just under half.
    rounding_offset = f"(abs({whole}) - if({sign} < 0, 0.0001, 0))"
    units = f"(2000 * abs({paid} * {part}) + {rounding_offset}) div nullif(2000 * abs({whole}), 0)"
    return expr(f"coalesce(cast({sign} * ({units}) AS {TOTAL_TYPE}), 0)")


def cent_share(paid: str, part: str, whole: str) -> Column:
    """Compute ``paid * part / whole`` to the cent, rounding ties away from zero. Return 0 if ``whole`` is zero."""
    cents = (
        f"(200 * abs({paid} * {part}) + abs({whole})) div nullif(2 * abs({whole}), 0)"
    )
    return expr(
        f"coalesce(cast({_sign_sql(paid, part, whole)} * ({cents}) * 0.01 AS {TOTAL_TYPE}), 0)"
    )


def _sign_sql(*factors: str) -> str:
    return "(" + " * ".join(f"if({factor} < 0, -1, 1)" for factor in factors) + ")"
