"""Recommend shows from an upcoming year to each customer.

Customers tend to return to the same halls. A show's score for a customer is their share of a hall's
past seat sales times the seats the show offers there, taking the maximum over halls. Customers
whose halls have too few candidates fall back to the most popular shows.

Candidates come from ranked lists: one per hall, plus a global popularity list. A customer's top
``k`` unseen shows lie within the first ``k`` + (shows seen) entries of their lists, so truncating
at that depth gives exact results and avoids a cross join of customers and shows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.functions.dates import in_period
from stagebook.operators.joins import keep_found, join_aggregate, with_match_flag
from stagebook.operators.labels import rename_producer_id
from stagebook.operators.ordering import (
    get_group_limit,
    has_large_group,
    with_row_number,
    top_per_group,
)
from stagebook.session import run_concurrently
from stagebook.sources.folders import materialize
from stagebook.sources.schemas import SHOW_KEY, TICKET_KEY
from stagebook.sources.tables import Tables

_LIST_KEY = ("by_hall", "list_id")
_PAGE_KEY = (*_LIST_KEY, "page")
_CUSTOMER_SHOW_KEY = ("id_customer", *SHOW_KEY)


@dataclass(frozen=True)
class Recommender:
    """Holds ranked show ``lists``, each list's customers (``followers``) and purchased candidates (``seen``)."""

    lists: DataFrame
    followers: DataFrame
    seen: DataFrame

    @classmethod
    def fit(cls, tables: Tables, year: int) -> Recommender:
        """Fit on the stored tickets and seats. The candidates are the shows scheduled in ``year``."""
        schedule = tables.representation.where(
            in_period(date(year, 1, 1), date(year, 12, 31))
        )
        candidates = schedule.select(*SHOW_KEY).distinct()
        tickets = rename_producer_id(tables.tickets)
        purchases = materialize(
            with_match_flag(
                tickets.select(*_CUSTOMER_SHOW_KEY).distinct(),
                candidates,
                "is_candidate",
            )
        )
        seen = purchases.where(F.col("is_candidate")).select(*_CUSTOMER_SHOW_KEY)
        customers = purchases.groupBy("id_customer").agg(
            F.count_if("is_candidate").alias("n_seen")
        )

        hall_customers = join_aggregate(
            _compute_hall_shares(tickets, tables.ticket_show),
            customers,
            ["id_customer"],
        )
        customer_lists = hall_customers.unionByName(
            _with_global_list_key(customers).withColumn("share", F.lit(1.0))
        )
        ranked_lists = _rank_shows_by_hall(schedule).unionByName(
            _rank_shows_by_popularity(candidates, seen)
        )
        return cls(
            *run_concurrently(
                schedule.sparkSession, materialize, [ranked_lists, customer_lists]
            ),
            seen,
        )

    def recommend(self, k: int) -> DataFrame:
        """Return each customer's top ``k`` unseen shows, ranked in ``place``; fewer only if candidates run out."""
        return self._best_unseen(self.followers, k)

    def most_popular(self, customers: DataFrame, k: int) -> DataFrame:
        """Return the popularity baseline: for each given customer, the ``k`` unseen shows with the most buyers."""
        return self._best_unseen(
            keep_found(
                self.followers.where(~F.col("by_hall")), customers, ["id_customer"]
            ),
            k,
        )

    def _best_unseen(self, customer_lists: DataFrame, k: int) -> DataFrame:
        # Lists are joined in pages that double in size, so a customer joins to at most about twice
        # the shows needed, and the page count grows logarithmically with depth.
        def rank_to_page(rank: Column) -> Column:
            return F.length(F.bin(F.floor((rank - 1) / k)))

        max_rank = F.col("n_seen") + k
        customer_pages = customer_lists.withColumn(
            "page", F.explode(F.sequence(F.lit(1), rank_to_page(max_rank)))
        )
        scored = (
            _join_customers_to_pages(
                customer_pages,
                self.lists.withColumn("page", rank_to_page(F.col("rank"))),
            )
            .where(F.col("rank") <= max_rank)
            .groupBy(*_CUSTOMER_SHOW_KEY)
            .agg(F.max(F.col("share") * F.col("appeal")).alias("score"))
            .join(self.seen, list(_CUSTOMER_SHOW_KEY), "left_anti")
        )
        top_shows = top_per_group(
            scored, ["id_customer"], [F.desc("score"), *SHOW_KEY], k
        )
        return top_shows.select("id_customer", "place", *SHOW_KEY)


def count_hits(recommended: DataFrame, sales: DataFrame) -> int:
    """Count the recommendations that match a later purchase in ``sales``."""
    return keep_found(recommended, sales, _CUSTOMER_SHOW_KEY).count()


def _join_customers_to_pages(customer_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Join customers to the shows on their pages, salting skewed page keys.

    Every customer joins to the first page of the global list, making it a hot key. A page with too many
    customers for one task is replicated, and its customers are hashed across the replicas.
    """
    salt_counts = customer_pages.groupBy(*_PAGE_KEY).agg(
        F.ceil(F.count("*") / get_group_limit(customer_pages)).alias("copies")
    )
    hot_pages = materialize(salt_counts.where(F.col("copies") > 1))
    n_salts = F.coalesce("copies", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_aggregate(df, hot_pages, _PAGE_KEY, "left")
            .withColumn("copy", salt)
            .drop("copies")
        )

    salted = with_salt(customer_pages, F.pmod(F.xxhash64("id_customer"), n_salts))
    return join_aggregate(
        salted,
        with_salt(pages, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        [*_PAGE_KEY, "copy"],
    )


def _compute_hall_shares(tickets: DataFrame, seats: DataFrame) -> DataFrame:
    seat_counts = materialize(
        seats.join(tickets, list(TICKET_KEY))
        .groupBy("id_customer", "id_theater_hall")
        .count()
    )
    hall_totals = seat_counts.groupBy("id_theater_hall").agg(
        F.sum("count").alias("all_seats")
    )
    return _with_hall_list_key(
        join_aggregate(seat_counts, hall_totals, ["id_theater_hall"])
    ).select(
        *_LIST_KEY, "id_customer", (F.col("count") / F.col("all_seats")).alias("share")
    )


def _rank_shows_by_hall(schedule: DataFrame) -> DataFrame:
    seats_offered = F.sum(F.greatest("hall_capacity", F.lit(0)))
    return _rank_shows(
        _with_hall_list_key(schedule)
        .groupBy(*_LIST_KEY, *SHOW_KEY)
        .agg(seats_offered.alias("appeal"))
    )


def _rank_shows_by_popularity(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Rank all candidates by distinct customer count. A negative ``appeal`` sorts them after any hall's shows."""
    buyers = candidates.unionByName(seen, allowMissingColumns=True)
    popularity = _with_global_list_key(
        buyers.groupBy(*SHOW_KEY).agg(F.count("id_customer").alias("appeal"))
    )
    return _rank_shows(popularity).withColumn("appeal", -F.col("rank"))


def _rank_shows(shows: DataFrame) -> DataFrame:
    return with_row_number(
        shows,
        _LIST_KEY,
        [F.desc("appeal"), *SHOW_KEY],
        "rank",
        split=has_large_group(shows, _LIST_KEY),
    )


def _with_hall_list_key(df: DataFrame) -> DataFrame:
    return df.withColumns({"by_hall": F.lit(True), "list_id": F.col("id_theater_hall")})


def _with_global_list_key(df: DataFrame) -> DataFrame:
    return df.withColumns({"by_hall": F.lit(False), "list_id": F.lit(0).cast("bigint")})
