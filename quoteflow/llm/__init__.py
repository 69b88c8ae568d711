"""Preparing training text: cleaning, de-duplication, formatting and packing of documents."""
