"""Log analysis for multi-step workflows (sagas)."""
