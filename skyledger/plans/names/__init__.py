"""Entity resolution jobs for city names."""

from skyledger.plans.names.spellings import (
    canonical_city_names,
    city_alias_groups,
    watchlist_name_suggestions,
)

__all__ = [
    "canonical_city_names",
    "city_alias_groups",
    "watchlist_name_suggestions",
]
