"""Spark ML models that estimate values not available from rules or published figures."""
