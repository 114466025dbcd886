"""Bank account jobs: event-sourced balances and ordered command processing."""
