"""Generic distributed operators, independent of the shop's data model.

Each one tolerates data skew, where a single key accounts for a large share of the rows.
"""
