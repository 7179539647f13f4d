"""Derived columns built from Spark expressions: age bands, release years, genre tokens, UTC dates."""
