"""Preparation of training text: packing, scoring, encoding, near-copies, filters, archives and search."""
