"""Column expressions and DataFrame helpers shared by the operators."""

from contrail.functions.columns import (
    ROUTE_KEYS,
    route_order,
    with_position,
)

__all__ = ["ROUTE_KEYS", "route_order", "with_position"]
