"""Frequent itemsets, association rules and co-purchase analysis.

A basket DataFrame has an ``items`` column of type ``array<string>``. An itemset is such an array
sorted by code point.
"""
