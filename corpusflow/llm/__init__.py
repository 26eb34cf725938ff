"""Preparation of training text: filtering, deduplication, decontamination, mixing, scoring, packing."""
