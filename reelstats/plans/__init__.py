"""The analyses, each a function of (spark, source, **parameters) returning a DataFrame."""
