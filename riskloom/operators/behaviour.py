"""How clients move money over time: circular payments and changes against their own past."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import settings
from riskloom.functions.dates import days_until
from riskloom.functions.numeric import exact_avg, exact_stddev, round2

# A return comes within so many days, and brings back at least so many percent.
RETURN_DAYS = 7
RETURN_PERCENT = 95

# Payments are collected over so many days.
COLLECTING_DAYS = 7

RECENT_DAYS = 30
BASELINE_DAYS = 60


def _at_least_percent(part: Column, whole: Column, percent: int) -> Column:
    """``part >= percent / 100 * whole`` in exact decimals; amounts too large for them are compared as doubles."""
    exact = part.try_cast("decimal(30,10)") * 100 >= whole.try_cast("decimal(30,10)") * percent
    return F.coalesce(exact, part * 100 >= whole * percent)


def round_trip_payments(typed_txns: DataFrame) -> DataFrame:
    """Outflows whose money comes back within days in nearly the same amount, each with its earliest return.

    Payments of a client with the same date and amount have the same returns. So the search runs over distinct
    amounts of a client's day, which stay few however many payments a client makes, and its results are joined to
    the payments afterwards. Amounts fall into bins whose width is the allowed difference, so an outflow
    meets only returns of its client's next days from its own bin and the one below.
    """
    valid = typed_txns.filter("client_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount > 0")
    outflows = valid.filter(F.col("transaction_type").isin("Withdrawal", "Transfer"))
    returns = (
        valid.filter("transaction_type = 'Deposit'")
        .groupBy("client_id", F.col("transaction_date").alias("return_date"), F.col("transaction_amount").alias("return_amount"))
        .agg(F.min("transaction_id").alias("return_transaction_id"))
    )

    def place(amount: str) -> Column:
        return F.log(F.col(amount)) / -math.log(RETURN_PERCENT / 100)

    # The small margin covers rounding of the logarithm; what it lets in is compared exactly below.
    bins = F.sequence(F.floor(place("transaction_amount") - 1 - 1e-6), F.floor(place("transaction_amount") + 1e-6))
    day_amount = ["client_id", "transaction_date", "transaction_amount"]
    asked = outflows.select(day_amount).distinct()
    asked = asked.select("*", F.explode(F.sequence(F.lit(1), F.lit(RETURN_DAYS))).alias("days"))
    asked = asked.select(*day_amount, F.date_add("transaction_date", F.col("days")).alias("return_date"), F.explode(bins).alias("bin"))
    met = asked.join(returns.withColumn("bin", F.floor(place("return_amount"))), ["client_id", "return_date", "bin"])
    fits = (F.col("return_amount") <= F.col("transaction_amount")) & _at_least_percent(
        F.col("return_amount"), F.col("transaction_amount"), RETURN_PERCENT
    )
    earliest = F.min(F.struct("return_date", "return_transaction_id", "return_amount")).alias("first")
    found = met.filter(fits).groupBy(day_amount).agg(earliest)
    return outflows.join(found, day_amount).select(
        "transaction_id", *day_amount, "first.return_transaction_id", "first.return_date", "first.return_amount"
    ).select(
        "transaction_id", "client_id", "transaction_date", "transaction_amount", "return_transaction_id", "return_date", "return_amount"
    )


def converging_payments(payments: DataFrame, limit: int = settings.LARGE_AMOUNT) -> DataFrame:
    """Accounts that collect more than ``limit`` within a week from clients who each pay no more than that.

    ``payments`` are typed transactions with the receiving account in ``account_id``; transfers up to ``limit``
    count. There is one row for each account and day with a payment, looking back a week. Payments are first added
    up by account, client and day; only these sums are repeated for the week's windows that hold them.
    """
    amount = F.col("transaction_amount")
    small = payments.filter((F.col("transaction_type") == "Transfer") & (amount > 0) & (amount <= limit))
    owned = small.filter("account_id IS NOT NULL AND client_id IS NOT NULL AND transaction_date IS NOT NULL")
    exact = amount.cast("decimal(28,10)")
    days = owned.groupBy("account_id", "client_id", "transaction_date").agg(F.sum(exact).alias("paid"), F.count(F.lit(1)).alias("n"))
    later = F.explode(F.sequence(F.lit(0), F.lit(COLLECTING_DAYS - 1))).alias("later")
    windows = days.select("*", later).withColumn("window_end", F.date_add("transaction_date", F.col("later")))
    clients = windows.groupBy("account_id", "window_end", "client_id").agg(
        F.sum("paid").alias("paid"), F.sum("n").alias("n"), F.bool_or(F.col("later") == 0).alias("pays_today")
    )
    counts = F.col("paid") <= limit
    accounts = clients.groupBy("account_id", "window_end").agg(
        F.count_if(counts).alias("n_clients"),
        F.sum(F.when(counts, F.col("n"))).alias("n_payments"),
        F.sum(F.when(counts, F.col("paid"))).alias("total"),
        F.bool_or("pays_today").alias("has_payment"),
    )
    found = accounts.filter(F.col("has_payment") & (F.col("total") > limit))
    return found.select("account_id", "window_end", "n_clients", "n_payments", F.col("total").cast("double").alias("total_amount"))


def client_behaviour_shift(typed_clients: DataFrame, typed_txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Each client's last 30 days against the 60 days before: frequency, amounts and new destinations.

    The deviation is in standard deviations of the baseline's amounts, null unless these differ.
    """
    days = days_until(as_of, "transaction_date")
    recent, baseline = days.between(1, RECENT_DAYS), days.between(RECENT_DAYS + 1, RECENT_DAYS + BASELINE_DAYS)
    rows = typed_txns.filter("client_id IS NOT NULL").withColumns({"recent": recent, "baseline": baseline}).filter("recent OR baseline")
    before, now = (F.when(F.col(period), F.col("transaction_amount")) for period in ("baseline", "recent"))
    activity = rows.groupBy("client_id").agg(
        F.count_if("recent").alias("n_recent"),
        F.count_if("baseline").alias("n_baseline"),
        exact_avg(now).alias("avg_recent"),
        exact_avg(before).alias("avg_baseline"),
        F.when(F.min(before) < F.max(before), exact_stddev(before)).alias("deviation"),
    )
    places = rows.filter("destination_country IS NOT NULL").groupBy("client_id", "destination_country")
    new = places.agg(F.bool_or("baseline").alias("known")).filter("NOT known")
    new = new.groupBy("client_id").agg(F.sort_array(F.collect_list("destination_country")).alias("new_destinations"))
    n_recent, n_baseline = (F.coalesce(name, F.lit(0)) for name in ("n_recent", "n_baseline"))
    joined = typed_clients.select("client_id").join(activity, "client_id", "left").join(new, "client_id", "left")
    return joined.select(
        "client_id",
        n_recent.alias("n_recent"),
        n_baseline.alias("n_baseline"),
        F.when(n_baseline > 0, (n_recent / RECENT_DAYS) / (n_baseline / BASELINE_DAYS)).alias("frequency_ratio"),
        "avg_recent",
        "avg_baseline",
        round2((F.col("avg_recent") - F.col("avg_baseline")) / F.nullif("deviation", F.lit(0.0))).alias("amount_deviation"),
        F.coalesce("new_destinations", F.array().cast("array<string>")).alias("new_destinations"),
    )
