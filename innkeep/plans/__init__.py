"""Dimensions, facts, loads and reports, each a lazy Spark plan."""
