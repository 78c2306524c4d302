"""Run-wide defaults shared by the jobs. Every job also takes these as parameters."""

from __future__ import annotations

import datetime as _dt

# As-of date that replaces the wall clock in every day-distance computation.
AS_OF = _dt.date(2027, 1, 1)

# Dates between which changes of a client's risk are followed.
TREND_DATES = (_dt.date(2026, 11, 1), _dt.date(2026, 12, 1), _dt.date(2027, 1, 1))

# Arrival time from which transactions are new to a saved model.
MODEL_CUTOFF = _dt.datetime(2026, 12, 1, tzinfo=_dt.timezone.utc)

# Seed of the isolation forests.
FOREST_SEED = 42
FOREST_TREES = 150
FOREST_MAX_SAMPLES = 256

# Share of rows the anomaly threshold flags, per entity.
CLIENT_CONTAMINATION = 0.2
TX_CONTAMINATION = 0.3

# Shares among which a measured one may be chosen.
CONTAMINATION_RATES = tuple(percent / 100 for percent in range(1, 51))

# Countries that the rule texts, transaction features and compliance vote treat as restricted.
RESTRICTED_COUNTRIES = ("Nigeria", "Russia")

# Amount above which a transaction counts as large (EUR).
LARGE_AMOUNT = 10000

# Canonical spellings of the closed text lists of the raw extracts.
TRANSACTION_TYPES = ("Deposit", "Withdrawal", "Transfer", "Investment")
TRANSACTION_STATUSES = ("Completed", "Pending", "Failed")
KYC_STATUSES = ("Verified", "Pending", "Under Review")
CUSTOMER_TYPES = ("Individual", "Business", "Corporate")
DOCUMENT_TYPES = ("Passport", "ID Card", "Utility Bill", "Bank Statement")
VERIFICATION_STATUSES = ("Verified", "Failed", "Pending")

# Upper bound on rows of a dimension that may be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000
