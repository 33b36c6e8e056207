"""Basket construction and frequent itemset mining."""
