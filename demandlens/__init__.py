"""Demand forecast diagnostics for many portfolios at once, on Apache Spark."""
