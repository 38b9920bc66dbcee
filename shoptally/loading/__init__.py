"""Constraint-aware table operations: data-quality checks, inserts, upserts and deletes.

This package only transforms DataFrames; the jobs in `shoptally.plans` publish the results.
"""
