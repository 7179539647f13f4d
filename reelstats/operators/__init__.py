"""Reusable DataFrame operators: top-k, dimension joins, block matrix products, dense id codes."""
