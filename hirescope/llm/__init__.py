"""Training-data operators: filtering, deduplicating, mixing and packing text."""
