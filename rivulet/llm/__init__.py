"""Preparation of training text: archives, near-duplicates, toxicity, secrets, mixing, sharding,
tokenising and packing. Nothing else in the library imports this subpackage."""
