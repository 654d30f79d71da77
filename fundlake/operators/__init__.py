"""Generic DataFrame operators: cleaning, relational, time-series and merges.

Operators take column names as arguments; they do not know the fund or
macro schemas.
"""
