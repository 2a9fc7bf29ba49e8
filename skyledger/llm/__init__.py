"""Text preprocessing for language-model training: filtering, deduplication, tokenization and sequence packing."""
