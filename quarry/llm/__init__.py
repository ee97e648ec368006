"""Training-data operators: language, duplicates, quality, toxicity, mixing, tokens."""
