"""Training-data preparation: duplicates, quality, toxicity, personal data, tokens and page text."""
