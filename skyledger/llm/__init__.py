"""Text preprocessing for language models: archive, filter, deduplicate, decontaminate, tokenize and pack a corpus."""
