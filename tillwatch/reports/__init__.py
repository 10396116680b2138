"""The seven daily monitoring reports and the tables that combine them.

Each report function returns an unordered DataFrame with an extra sort key column, ``place``.
``catalog`` defines the reports and sorts their rows by that key.
"""
