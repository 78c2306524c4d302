"""The risk tables as they would have looked at several past dates, computed in one pass.

A client at one date is handled as a client of its own: ``client_id`` becomes a struct of the client and the date.
The enrichment then serves all dates at once, without a run for each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import as_of_lit
from riskloom.functions.text import iso_date
from riskloom.operators import enrich, typed
from riskloom.operators.dims import CountryLookup
from riskloom.sources.tables import RawTables

DAY = 86_400_000_000


def _at_each(df: DataFrame, dates: list[dt.date], known: Column | None = None) -> DataFrame:
    """Repeat each row that has a client for the ``dates`` on which it was known (an array; by default all)."""
    all_dates = F.array(*[as_of_lit(date) for date in dates])
    repeated = df.filter("client_id IS NOT NULL").withColumn("as_of", F.explode(all_dates if known is None else known))
    return repeated.withColumn("client_id", F.struct("client_id", "as_of")).drop("as_of")


def transactions_at(account_txns: DataFrame, dates: list[dt.date]) -> DataFrame:
    """For each date, the version of each transaction that was current at its start (00:00 UTC).

    A version counts from its arrival until the next one arrives, so versions are shuffled once, whatever the
    number of dates. Re-deliveries end at once and never count.
    """
    columns = [c for c in typed.TYPED_TRANSACTION_COLUMNS if c not in ("transaction_id", "ingested_at", "status")]
    arrived = F.unix_micros("ingested_at")
    versions = account_txns.select("transaction_id", "ingested_at", "status", *columns)
    replaced = F.lead(arrived).over(Window.partitionBy("transaction_id").orderBy("ingested_at", "status", *columns))
    versions = versions.withColumn("replaced", replaced)

    def current(date: Column) -> Column:
        start = F.unix_date(date).cast("long") * DAY
        return (arrived < start) & (F.col("replaced").isNull() | (F.col("replaced") >= start))

    known = F.filter(F.array(*[as_of_lit(date) for date in dates]), current)
    return _at_each(versions, dates, known).drop("replaced")


def documents_at(kyc_documents: DataFrame, dates: list[dt.date]) -> DataFrame:
    """For each date, the documents uploaded before it; those without a usable upload date always count."""
    uploaded = iso_date("upload_date")
    known = F.filter(F.array(*[as_of_lit(date) for date in dates]), lambda date: uploaded.isNull() | (uploaded < date))
    return _at_each(kyc_documents, dates, known)


def enriched_clients_at(raw: RawTables, countries: CountryLookup, dates: list[dt.date]) -> DataFrame:
    """The enriched client table of each date, with the date in ``as_of``.

    The client extract has no history and is used whole.
    """
    current = typed.type_transactions(transactions_at(raw.account_txns, dates), countries, with_risk=True)
    activity = enrich.client_activity(enrich.transaction_facts(current, countries, F.col("client_id.as_of")))
    record = typed.document_of_record(typed.typed_documents(documents_at(raw.kyc_documents, dates)))
    clients = _at_each(typed.typed_clients(raw.kyc_clients, countries), dates)
    enriched = enrich.enriched_clients(clients, activity, countries, record)
    return enriched.select("client_id.*", *[c for c in enriched.columns if c != "client_id"])
