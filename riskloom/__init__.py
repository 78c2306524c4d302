"""riskloom: a Spark-native client due-diligence (KYC) and transaction risk engine.

The library reads a bank's raw client, identity-document, transaction, country-risk and
rule-catalog extracts, types and de-duplicates them, enriches transactions and clients,
scores both with a weighted rule catalog and with a distributed isolation forest, and
combines the results into risk reports and review verdicts. Every step is a DataFrame
transformation that Catalyst plans and Spark executes across the cluster.
"""

__version__ = "0.1.0"
