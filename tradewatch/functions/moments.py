"""Mean and variance aggregates that are exact for a constant column.

Floating-point error can give such a column a tiny nonzero variance, which standardization
would amplify.
"""


def mean(value: str) -> str:
    """Return the mean, clamped between the minimum and maximum values."""
    return f"least(greatest(avg({value}), min({value})), max({value}))"


def variance(value: str) -> str:
    """Return the population variance."""
    return f"IF(min({value}) = max({value}), 0D, var_pop({value}))"
