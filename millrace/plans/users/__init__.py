"""User profiles: changelog compaction, change data capture and phonetic name matching."""
