"""Column expressions for payment rules.

Everything here is a built-in Spark expression, so rules stay JVM-side and
fuse into whole-stage generated code.  Text comparisons are exact: case and
blanks matter unless a function says it normalizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.functions.rounding import round_half_up_exact

# Payment kinds of the wallet feed.
TXN_TYPES = ("p2p", "p2m", "withdrawal", "topup")
# Payment outcomes of the wallet feed.
STATUSES = ("completed", "rejected", "pending")


@dataclass(frozen=True)
class SilverRules:
    """Business rules of the bronze-to-silver cleaning step.

    Defaults: completed payments with a positive amount are kept; amounts
    below 20 are 'micro', below 100 'medium', else 'high'; peak hours are
    12:00-14:00 and 18:00-22:00 with both ends included; person-to-merchant
    payments earn a 1.5% commission rounded to cents.
    """

    kept_status: str = "completed"
    micro_below: float = 20.0
    medium_below: float = 100.0
    peak_ranges: tuple[tuple[str, str], ...] = (("12:00", "14:00"), ("18:00", "22:00"))
    commission_type: str = "p2m"
    commission_rate: float = 0.015


DEFAULT_RULES = SilverRules()


def is_clean(rules: SilverRules = DEFAULT_RULES) -> Column:
    """True for rows kept by cleaning; NULL status or amount gives false."""
    keep = (F.col("status") == F.lit(rules.kept_status)) & (F.col("amount") > 0)
    return F.coalesce(keep, F.lit(False))


def amount_tier(amount: Column, rules: SilverRules = DEFAULT_RULES) -> Column:
    """'micro' / 'medium' / 'high'; upper bounds are exclusive."""
    return (
        F.when(amount < rules.micro_below, F.lit("micro"))
        .when(amount < rules.medium_below, F.lit("medium"))
        .when(amount.isNotNull(), F.lit("high"))
    )


def is_peak_hour(txn_time: Column, rules: SilverRules = DEFAULT_RULES) -> Column:
    """Peak when the time text lies in a peak range, ends included.

    The comparison is on text, as stored: '13:30:00' is peak, '9:05' is not.
    A NULL time is not peak.
    """
    cond = F.lit(False)
    for lo, hi in rules.peak_ranges:
        cond = cond | txn_time.between(F.lit(lo), F.lit(hi))
    return F.coalesce(cond, F.lit(False))


def commission(amount: Column, txn_type: Column, rules: SilverRules = DEFAULT_RULES) -> Column:
    """Commission of a payment: the double product amount * rate rounded half
    up to cents on its exact binary value for the commission type, else 0.0
    (also for a NULL type)."""
    charged = round_half_up_exact(amount * F.lit(rules.commission_rate), 2)
    return F.when(txn_type == F.lit(rules.commission_type), charged).otherwise(F.lit(0.0))


def hour_of_day(txn_time: Column) -> Column:
    """The first two characters of the time text ('9:' from '9:05')."""
    return F.substring(txn_time, 1, 2)


def month_of(txn_date: Column) -> Column:
    """The yyyy-MM prefix of a yyyy-MM-dd date text."""
    return F.substring(txn_date, 1, 7)


def valid_date(txn_date: Column) -> Column:
    """True when the text is a real calendar date written yyyy-MM-dd."""
    parsed = F.try_to_timestamp(txn_date, F.lit("yyyy-MM-dd"))
    shaped = txn_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.coalesce(
        shaped & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == txn_date),
        F.lit(False),
    )


def valid_time(txn_time: Column) -> Column:
    """True for a zero-padded HH:mm time of day (00:00 to 23:59)."""
    return F.coalesce(txn_time.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"), F.lit(False))


def date_epoch_day(txn_date: Column) -> Column:
    """Days since 1970-01-01 of a yyyy-MM-dd text; independent of time zone."""
    return F.unix_date(F.to_date(F.try_to_timestamp(txn_date, F.lit("yyyy-MM-dd"))))


def utc_date(instant: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def event_time_utc(txn_date: Column, txn_time: Column) -> Column:
    """The instant txn_date txn_time read as UTC, for zero-padded HH:mm times;
    NULL otherwise.  Built from epoch seconds, so the session time zone does
    not shift it."""
    seconds = (
        date_epoch_day(txn_date).cast("bigint") * 86400
        + F.substring(txn_time, 1, 2).try_cast("int") * 3600
        + F.substring(txn_time, 4, 2).try_cast("int") * 60
    )
    return F.when(valid_time(txn_time) & valid_date(txn_date), F.timestamp_seconds(seconds))


def normalize_label(c: Column) -> Column:
    """Trim blanks and lower-case a label ('  Completed ' -> 'completed')."""
    return F.lower(F.trim(c))


def normalize_time(txn_time: Column) -> Column:
    """'H:mm' padded to 'HH:mm', 'HH:mm:ss' cut to 'HH:mm'; other forms NULL."""
    padded = F.when(
        txn_time.rlike(r"^[0-9]:[0-5][0-9]\z"), F.concat(F.lit("0"), txn_time)
    ).when(
        txn_time.rlike(r"^[0-9]{2}:[0-5][0-9](:[0-5][0-9])?\z"), F.substring(txn_time, 1, 5)
    )
    return F.when(valid_time(padded), padded)


def currency_label(amount: Column, symbol: str = "S/") -> Column:
    """Currency text: the symbol, then the amount rounded to a whole number
    with ties to even and comma thousands separators ('S/1,234,568').  A
    negative amount keeps its minus after the symbol."""
    return F.when(amount.isNotNull(), F.concat(F.lit(symbol), F.format_number(amount, 0)))
