"""Text preprocessing for search: cleaning, analysis chains, vocabularies and duplicate detection."""
