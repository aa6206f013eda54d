"""Location expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from careerscope.functions.text import strip_ws

# The fifty US state codes and their names.  DC and territories are not
# listed and pass through unchanged.
STATE_NAMES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas",
    "CA": "California", "CO": "Colorado", "CT": "Connecticut", "DE": "Delaware",
    "FL": "Florida", "GA": "Georgia", "HI": "Hawaii", "ID": "Idaho",
    "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas",
    "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine", "MD": "Maryland",
    "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota", "MS": "Mississippi",
    "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada",
    "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico", "NY": "New York",
    "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio", "OK": "Oklahoma",
    "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island", "SC": "South Carolina",
    "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah",
    "VT": "Vermont", "VA": "Virginia", "WA": "Washington", "WV": "West Virginia",
    "WI": "Wisconsin", "WY": "Wyoming",
}


def state_full_name(c: Column) -> Column:
    """Exact upper-case state codes to names; anything else unchanged."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(STATE_NAMES.items())])
    return F.coalesce(F.try_element_at(mapping, c), c)


def split_location(c: Column) -> tuple[Column, Column]:
    """City and state: the first and second comma-separated parts, stripped.

    Later parts are ignored; no comma gives a NULL state; NULL gives NULLs.
    """
    parts = F.split(c, ",")
    city = strip_ws(F.get(parts, 0))
    state = strip_ws(F.get(parts, 1))
    return city, state
