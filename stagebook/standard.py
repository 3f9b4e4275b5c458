"""Default query parameters for the standard run."""

from datetime import date
from decimal import Decimal

# The tour report and the popularity rankings share a start date but have different end dates.
PERIOD_START = date(2012, 2, 29)
TOUR_END = date(2021, 4, 17)
RANKING_END = date(2018, 4, 17)

# Report dates for the price list, home performance balances and away performance balances.
PRICE_DAY = date(2021, 8, 30)
HOME_DAY = date(2019, 7, 23)
VISIT_DAY = date(2020, 3, 6)

EXPECTED_REVENUE = Decimal(2000)

# The stored tables end where the feeds begin. Models are trained on all but the last stored year.
FEED_YEAR = 2022
STORED_AS_OF = date(FEED_YEAR, 1, 1)
TRAINING_CUTOFF = date(FEED_YEAR - 1, 1, 1)
CLOSING_DATES = (TRAINING_CUTOFF, STORED_AS_OF)
MID_YEAR_CLOSE = date(FEED_YEAR, 7, 1)
INSTALMENT_DATES = (date(2014, 1, 1), date(FEED_YEAR + 1, 1, 1))
