"""DataFrame transformations.

`joins`, `timeline`, `quantiles`, `clipping` and `regions` are generic operators that stay
parallel under key skew. The other modules contain fleet-specific business logic.
"""
