"""Column lists and types of the stored tables."""

from __future__ import annotations

# The listing state and the stored listing table share these thirteen columns, in this order.
LISTING_COLUMNS = [
    ("listing_id", "bigint"),
    ("title", "string"),
    ("price", "double"),
    ("mileage", "double"),
    ("fuel", "string"),
    ("engine", "double"),
    ("transmission", "string"),
    ("city", "string"),
    ("last_updated", "string"),
    ("year", "int"),
    ("date_posted", "timestamp_ntz"),
    ("status", "string"),
    ("time_to_sell", "double"),
]
LISTING_NAMES = [name for name, _ in LISTING_COLUMNS]

# The stored listing table adds the dealer's cost.
STORED_LISTING_COLUMNS = LISTING_COLUMNS + [("cost_basis", "double")]
STORED_LISTING_NAMES = [name for name, _ in STORED_LISTING_COLUMNS]

# The twelve text fields scraped per ad.
SCRAPED_FIELDS = [
    "body_type",
    "listing_id",
    "title",
    "price",
    "color",
    "year",
    "mileage",
    "fuel",
    "engine",
    "transmission",
    "city",
    "last_updated",
]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string for ``columns``."""
    return ", ".join(f"{name} {kind}" for name, kind in columns)
