"""Demand models. Spark processes regions in parallel; each group holds one row per day for a single region."""
