"""Reports and jobs built from the operators.

Functions named like a report take DataFrames; functions ending in ``_at`` take a
session and the folder holding the raw tables.
"""
