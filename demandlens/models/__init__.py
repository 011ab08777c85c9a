"""Benchmarks and lightweight models fitted to the demand extracts."""
