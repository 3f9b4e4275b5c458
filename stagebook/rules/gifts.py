"""Validation rules for new donations: a known donor, a known company, and one donation per donor and company."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.functions.conditions import any_null
from stagebook.operators.joins import with_match_flag
from stagebook.rules.constraints import build_limit_checks
from stagebook.rules.verdicts import VERDICT_COLUMNS, with_dedup_verdict, is_unmatched
from stagebook.sources.schemas import DONATION, DONATION_FEED, REQUIRED_COLUMNS
from stagebook.sources.tables import Tables


def judge_gifts(
    tables: Tables,
    gifts: DataFrame,
    *,
    turn: Column | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Deduplicate donations, validate them in ascending seq or ``turn`` order and add the ``with_verdict`` columns.

    The rules are ``missing_value`` (a null in any column except the duration and the ``optional`` columns),
    ``too_large`` (the duration), ``unknown_donor``, ``unknown_company`` and ``duplicate_gift`` (a donation with
    the same donor and company is already stored, or was accepted earlier).
    """
    lookups = {
        "donor_known": tables.donators.select("id_donator"),
        "company_known": tables.theater_company.select("id_theater"),
        "stored": tables.donation.select(*DONATION.key).distinct(),
    }
    flagged_df = gifts.dropDuplicates(["seq"])
    for flag_name, keys_df in lookups.items():
        flagged_df = with_match_flag(flagged_df, keys_df, flag_name)
    rules = {
        "missing_value": any_null(
            column
            for column in REQUIRED_COLUMNS[DONATION_FEED]
            if column not in optional
        ),
        "too_large": build_limit_checks(DONATION)["duration_donation"],
        "unknown_donor": is_unmatched("donor_known", "id_donator"),
        "unknown_company": is_unmatched("company_known", "id_theater"),
        "duplicate_gift": F.col("stored"),
    }
    validated_df = with_dedup_verdict(
        flagged_df, rules, "duplicate_gift", DONATION.key, turn
    )
    return validated_df.select(*DONATION_FEED.columns, *VERDICT_COLUMNS)


def donations_of(accepted: DataFrame) -> DataFrame:
    """Add given_on, the date stored in the donation table, to accepted donations."""
    return accepted.withColumn("given_on", F.to_date("given_at"))
