"""Text preprocessing for language model training: scoring, filtering, deduplication, formatting and tokenization."""
