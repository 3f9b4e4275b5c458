"""Generate a random theater network from small value pools to produce ties, conflicts, nulls and boundary values.

All rows are synthetic, including the deliberately malformed strings. Only two constraints hold: the
primary keys of the stored tables, and that feed rows with the same seq are exact duplicates.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from random import Random

from stagebook.functions.fares import FARES
from stagebook.sources.schemas import AMOUNTS, SOURCE_TABLES

THEATERS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 0, -8, 2**63 - 1]
CAPACITIES = [3, 3, 3, 6, 8, 40, 0, -2, 10_000, 2**31 - 1]
TEXTS = [
    "Ode",
    "Ode",
    "ode",
    "Ode ",
    "",
    None,
    'a,"b"\\',
    "x\r\ny|z",
    "é" * 50,
    "é" * 26,
    "🎭" * 50,
    "～",
]
STATUSES = [*FARES, *FARES, "CHILD", "normal ", "vip", "s" * 51]
DAYS = [
    date.fromisoformat(day)
    for day in (
        "1969-12-31 2012-02-28 2012-02-29 2018-04-17 2018-04-18 2019-07-23 2019-07-23 2020-03-06 2020-03-06 "
        "2020-12-31 2021-01-01 2021-04-17 2021-08-30 2021-12-31 2022-01-01 2022-03-31 2022-08-01"
    ).split()
]
EXTREME_DATES = ["01-01-0001", "10-10-1582", "31-12-9999"]
INVALID_DATES = [
    "",
    None,
    "30-02-2022",
    "29-02-1900",
    "01-01-0000",
    "1-1-2022",
    "01-01-2022\n",
    "٠١-٠١-٢٠٢٢",
    "2022-01-01",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all thirteen source tables, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def biased_choice(default: object, *alternatives: object) -> object:
        return default if rng.random() < 0.85 else choice(alternatives)

    def deduplicate_by_key(table_name: str, rows: list[dict]) -> list[dict]:
        return list(
            {
                tuple(row[column] for column in SOURCE_TABLES[table_name].key): row
                for row in rows
            }.values()
        )

    def generate_label() -> str | None:
        return choice([f"House {rng.randrange(1000)}", choice(TEXTS)])

    def generate_amount() -> str | None:
        return biased_choice(
            choice(["0", "-100", "-100", "100", "-250.55", "900"]),
            None,
            None,
            None,
            "-999999999999.99",
        )

    halls = [
        {
            "id_theater": theater_id,
            "label_theater": generate_label(),
            "hall_capacity": choice(CAPACITIES),
            "city_hall": choice(TEXTS),
        }
        for theater_id in [*THEATERS, 2, 3]
        if theater_id != 7
    ]
    companies = [
        {
            **hall,
            "label_theater": generate_label(),
            "hall_capacity": biased_choice(hall["hall_capacity"], None, 5),
        }
        | {
            "budget": biased_choice(
                choice(["0", "-1", "1999.99", "2000", "900", "9999999999999.99"]), None
            )
        }
        | {"budget_month": biased_choice(choice(DAYS), None)}
        for hall in [*halls, {"id_theater": 7, "hall_capacity": 3}]
        if hall["id_theater"] != 6
    ]
    shows = [
        {
            "id_show": choice(range(5)),
            "label_show": choice(TEXTS),
            "id_theater": choice(THEATERS),
        }
        for _ in range(25)
    ]
    customers = [
        {
            "id_customer": choice(range(25)),
            "name_customer": generate_label(),
            "status": choice(STATUSES),
        }
        | {
            "age": biased_choice(30, None, -(2**31), 9999, 10_000),
            "id_status": biased_choice(1, None, 2**63 - 1),
        }
        for _ in range(45)
    ]
    donations = [
        {
            "id_donator": choice(range(7)),
            "id_theater": choice(THEATERS),
            "price_donation": generate_amount(),
        }
        | {"duration_donation": choice([None, -1, 0, 1, 2, 14])}
        for _ in range(25)
    ]

    def generate_performance() -> dict:
        show, hall = choice(shows), choice(halls)
        home_halls = [
            candidate
            for candidate in halls
            if candidate["id_theater"] == show["id_theater"]
        ]
        hall = choice([hall, hall, choice(home_halls or halls)])
        return {
            "dat": choice(DAYS),
            "id_show": biased_choice(show["id_show"], 9),
            "id_theater_company": show["id_theater"],
            "id_theater_hall": biased_choice(hall["id_theater"], 7, 1),
            "hall_capacity": biased_choice(hall["hall_capacity"], *CAPACITIES),
        } | {column: generate_amount() for column in AMOUNTS}

    schedule = [generate_performance() for _ in range(110)]

    def generate_sale(ticket_ids: range) -> dict:
        customer = choice(customers)
        status = biased_choice(customer["status"], None, *STATUSES)
        performance = choice(
            [
                schedule[0],
                choice(schedule[:15]),
                biased_choice(choice(schedule), generate_performance()),
            ]
        )
        return performance | {
            "id_ticket": choice(ticket_ids),
            "label_ticket": biased_choice("full", *TEXTS),
            "price_ticket": str(
                biased_choice(
                    FARES.get(str(status).lower(), 25), 0, "0.05", "-0.05", "12.35"
                )
            ),
            "id_theater": performance["id_theater_company"],
            "id_customer": biased_choice(customer["id_customer"], 99, 1),
            "status_customer": status,
        }

    def generate_payment_date(sale: dict) -> date:
        return sale["dat"] - timedelta(days=choice([0, 0, 0, 1, 15, 16, -1, -40, 400]))

    sales = [generate_sale(range(150)) for _ in range(400)]
    payments = [
        sale | {"dat": generate_payment_date(sale)}
        for sale in sales
        for _ in range(biased_choice(1, 0, 2))
    ]

    def build_feed(rows: list[dict]) -> list[dict]:
        rows_with_nulls = [
            biased_choice(row, row | {choice(list(row)): None})
            for row in rng.sample(rows, len(rows))
        ]
        sequenced_rows = [
            row | {"seq": 7 * i - 20} for i, row in enumerate(rows_with_nulls)
        ]
        return sequenced_rows + rng.sample(sequenced_rows, 15)

    def generate_booking_request(performance: dict) -> dict:
        day = choice(
            [performance["dat"], date(2024, 2, 29), date(2023, 5, choice([1, 2, 3]))]
        )
        return performance | {
            "booked_at": datetime(2022, choice(range(1, 13)), 9),
            "dat": biased_choice(
                day.strftime("%d-%m-%Y"), *INVALID_DATES, *EXTREME_DATES
            ),
            "prod_costs": generate_amount(),
        }

    def generate_donation_event() -> dict:
        return {
            "given_at": datetime(
                biased_choice(2022, 2021, 2023),
                choice([1, 1, 3, 12]),
                choice([1, 31]),
                choice([0, 23]),
            ),
            "id_donator": choice(range(7)),
            "id_theater": choice(THEATERS),
            "price_donation": biased_choice("12.50", "0", "-3"),
            "duration_donation": biased_choice(
                choice([1, 2, 14]), None, -1, 0, 9999, 10_000, -(2**31)
            ),
        }

    new_sales = [generate_sale(range(120, 200)) for _ in range(200)] + sales[:40]
    stored_tables = {
        "theater_hall": halls,
        "theater_company": companies,
        "shows": shows,
        "theater_customer": customers,
        "donators": [
            {"id_donator": donor_id, "label_donator": generate_label()}
            for donor_id in range(6)
        ],
        "donation": donations,
        "representation": schedule,
        "tickets": sales[20:],
        "payment_date": payments,
        "ticket_show": sales[:-20],
    }
    return {
        name: deduplicate_by_key(name, rows) for name, rows in stored_tables.items()
    } | {
        "booking_feed": build_feed(
            [
                generate_booking_request(
                    choice(
                        [
                            generate_performance(),
                            generate_performance(),
                            choice(schedule[:20]),
                        ]
                    )
                )
                for _ in range(220)
            ]
        ),
        "ticket_feed": build_feed(
            [
                sale
                | {
                    "sold_at": datetime.combine(
                        generate_payment_date(sale), time(23, 59)
                    )
                }
                for sale in new_sales + new_sales[:30]
            ]
        ),
        "donation_feed": build_feed([generate_donation_event() for _ in range(90)]),
    }
