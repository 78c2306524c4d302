"""The country risk dimension and the country standardization it drives."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.joins import bounded_broadcast
from riskloom.functions.text import clean, match_key


class DuplicateCountryKey(ValueError):
    """Two country rows collapse to the same case-insensitive lookup key."""


def country_risk_dim(country_risk: DataFrame) -> DataFrame:
    """The dimension as stored plus ``lookup_key`` (trimmed, lower-cased) and ``is_high``."""
    return country_risk.select(
        "country",
        "risk_level",
        "aml_compliance_score",
        match_key("country").alias("lookup_key"),
        (F.col("risk_level") == F.lit("High")).alias("is_high"),
    )


def validate_country_dim(dim: DataFrame) -> None:
    """Fail when two rows share a lookup key; lookups would otherwise multiply rows."""
    dup = dim.groupBy("lookup_key").count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateCountryKey(f"country lookup key {dup[0]['lookup_key']!r} is not unique")


@dataclass(frozen=True)
class CountryLookup:
    """A validated, size-checked country dimension ready for broadcast joins."""

    dim: DataFrame

    @classmethod
    def build(cls, country_risk: DataFrame) -> "CountryLookup":
        dim = country_risk_dim(country_risk)
        validate_country_dim(dim)
        return cls(bounded_broadcast(dim))

    def attach(
        self,
        df: DataFrame,
        column: str,
        standardized: str | None = None,
        risk_level: str | None = None,
        aml_score: str | None = None,
        matched_name: str | None = None,
    ) -> DataFrame:
        """Left-join the dimension on a raw country text column.

        Adds the requested outputs: ``standardized`` (canonical spelling when matched, else
        the trimmed text), ``risk_level``, ``aml_score`` and ``matched_name`` (the canonical
        name, null when unmatched). Null or unmatched text matches nothing.
        """
        key = f"__k_{column}"
        picks: list[Column] = [F.col("lookup_key").alias(key)]
        canon = f"__c_{column}"
        picks.append(F.col("country").alias(canon))
        if risk_level:
            picks.append(F.col("risk_level").alias(risk_level))
        if aml_score:
            picks.append(F.col("aml_compliance_score").alias(aml_score))
        d = self.dim.select(*picks)
        out = df.join(d, match_key(df[column]) == d[key], "left").drop(key)
        if matched_name:
            out = out.withColumn(matched_name, F.col(canon))
        if standardized:
            out = out.withColumn(standardized, F.coalesce(F.col(canon), clean(column)))
        return out.drop(canon)
