"""Composed jobs: typed inputs, enrichment, scoring and reports for one ``as_of`` date."""
