"""Schemas, keys and constraints for the theatre network's tables.

A company and its own hall share one id. A performance is at *home* when the two ids are equal and
*away* otherwise. The *producer* owns the show; the *host* owns the hall and receives the ticket revenue.
A *seat* is a ticket assigned to a performance, and a *room* is a hall with one of its capacities.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

ID = "bigint"
MONEY = "decimal(15,2)"
TOTAL = "decimal(25,2)"

SHOW_KEY = ("id_show", "id_theater_company")
ROOM_KEY = ("id_theater_hall", "hall_capacity")
PERFORMANCE_KEY = ("dat", *SHOW_KEY, *ROOM_KEY)
TICKET_KEY = ("id_ticket", "price_ticket", *SHOW_KEY)
SEAT_KEY = ("dat", *TICKET_KEY, *ROOM_KEY)
AMOUNTS = ("travel_costs_per_rep", "com_fees_per_rep", "global_price", "prod_costs")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their Spark types, and an optional primary key.

    ``partition`` is an integer-valued SQL expression that ``Books`` uses to partition the table on disk.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def extended(self, name: str, **columns: str) -> Table:
        """Return a new table with additional columns. Passing an existing column overrides its type."""
        return Table(name, {**self.columns, **columns}, self.key)


THEATER_HALL = Table(
    "theater_hall",
    {
        "id_theater": ID,
        "label_theater": "string",
        "hall_capacity": "int",
        "city_hall": "string",
    },
    key=("id_theater", "hall_capacity"),
)
THEATER_COMPANY = Table(
    "theater_company",
    {
        "id_theater": ID,
        "label_theater": "string",
        "hall_capacity": "int",
        "budget": MONEY,
        "budget_month": "date",
    },
    key=("id_theater",),
)
SHOWS = Table(
    "shows",
    {"id_show": ID, "label_show": "string", "id_theater": ID},
    key=("id_show", "id_theater"),
)
THEATER_CUSTOMER = Table(
    "theater_customer",
    {
        "id_customer": ID,
        "name_customer": "string",
        "age": "int",
        "status": "string",
        "id_status": ID,
    },
    key=("id_customer", "status"),
)
DONATORS = Table(
    "donators", {"id_donator": ID, "label_donator": "string"}, key=("id_donator",)
)
DONATION = Table(
    "donation",
    {
        "id_donator": ID,
        "id_theater": ID,
        "price_donation": MONEY,
        "duration_donation": "int",
    },
    key=("id_donator", "id_theater"),
)

PERFORMANCE_COLUMNS = {
    "dat": "date",
    "id_show": ID,
    "id_theater_company": ID,
    "id_theater_hall": ID,
    "hall_capacity": "int",
}
REPRESENTATION = Table(
    "representation",
    PERFORMANCE_COLUMNS | dict.fromkeys(AMOUNTS, MONEY),
    key=PERFORMANCE_KEY,
)
TICKETS = Table(
    "tickets",
    {
        "id_ticket": ID,
        "label_ticket": "string",
        "price_ticket": MONEY,
        "id_show": ID,
        "id_theater": ID,
        "id_customer": ID,
        "status_customer": "string",
    },
    key=("id_ticket", "price_ticket", "id_show", "id_theater"),
)
PAYMENT_DATE = Table(
    "payment_date",
    {
        "dat": "date",
        "id_ticket": ID,
        "price_ticket": MONEY,
        "id_show": ID,
        "id_theater": ID,
    },
    key=("dat", *TICKETS.key),
)
TICKET_SHOW = Table(
    "ticket_show",
    {
        "dat": "date",
        "id_ticket": ID,
        "price_ticket": MONEY,
        "id_show": ID,
        "id_theater_company": ID,
        "id_theater_hall": ID,
        "hall_capacity": "int",
    },
    key=SEAT_KEY,
)
DATES = Table("dates", {"dat": "date"}, key=("dat",))

# Feeds contain unvalidated rows. ``seq`` is the arrival sequence number; a redelivered row has the same ``seq``.
BOOKING_FEED = Table(
    "booking_feed",
    {"seq": ID, "booked_at": "timestamp_ntz", **REPRESENTATION.columns}
    | {"dat": "string"},
)
TICKET_FEED = Table(
    "ticket_feed",
    {
        "seq": ID,
        "sold_at": "timestamp_ntz",
        "dat": "date",
        "id_ticket": ID,
        "label_ticket": "string",
        "price_ticket": MONEY,
        "id_show": ID,
        "id_theater_company": ID,
        "id_theater_hall": ID,
        "hall_capacity": "int",
        "id_customer": ID,
        "status_customer": "string",
    },
)
DONATION_FEED = Table(
    "donation_feed", {"seq": ID, "given_at": "timestamp_ntz", **DONATION.columns}
)

STORED_TABLES = (
    THEATER_HALL,
    THEATER_COMPANY,
    SHOWS,
    THEATER_CUSTOMER,
    DONATORS,
    DONATION,
    REPRESENTATION,
    TICKETS,
    PAYMENT_DATE,
    TICKET_SHOW,
)
FEEDS = (BOOKING_FEED, TICKET_FEED, DONATION_FEED)
SOURCE_TABLES = {table.name: table for table in (*STORED_TABLES, *FEEDS)}


@dataclass(frozen=True)
class ForeignKey:
    """Columns of ``child`` that reference the primary key of ``parent``. Not enforced if any of them is null."""

    child: Table
    columns: tuple[str, ...]
    parent: Table


FOREIGN_KEYS = (
    ForeignKey(THEATER_COMPANY, ("id_theater", "hall_capacity"), THEATER_HALL),
    ForeignKey(SHOWS, ("id_theater",), THEATER_COMPANY),
    ForeignKey(DONATION, ("id_donator",), DONATORS),
    ForeignKey(DONATION, ("id_theater",), THEATER_COMPANY),
    ForeignKey(REPRESENTATION, SHOW_KEY, SHOWS),
    ForeignKey(REPRESENTATION, ROOM_KEY, THEATER_HALL),
    ForeignKey(TICKETS, ("id_show", "id_theater"), SHOWS),
    ForeignKey(TICKETS, ("id_customer", "status_customer"), THEATER_CUSTOMER),
    ForeignKey(PAYMENT_DATE, TICKETS.key, TICKETS),
    ForeignKey(TICKET_SHOW, TICKET_KEY, TICKETS),
    ForeignKey(TICKET_SHOW, ROOM_KEY, THEATER_HALL),
)

# Columns whose non-null values must be unique.
UNIQUE_LABELS = {
    THEATER_HALL: "label_theater",
    THEATER_COMPANY: "label_theater",
    DONATORS: "label_donator",
}

# NOT NULL columns: primary keys and a ticket's customer. Feeds inherit the requirements of the
# tables derived from them.
REQUIRED_COLUMNS = {table: table.key for table in STORED_TABLES} | {
    TICKETS: (*TICKETS.key, "id_customer"),
    BOOKING_FEED: PERFORMANCE_KEY,
    TICKET_FEED: ("sold_at", *SEAT_KEY, "id_customer"),
    DONATION_FEED: ("given_at", *DONATION.key, "price_donation"),
}

# Size limits: string length in code points, and absolute value for bounded numeric columns.
MAX_TEXT_LENGTH = 50
MAX_MAGNITUDE = {
    "age": 9999,
    "hall_capacity": 9999,
    "duration_donation": 9999,
    "budget": Decimal("9999999.99"),
}
