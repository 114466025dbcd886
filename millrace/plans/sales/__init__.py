"""Sales metrics from the order stream: running totals, windowed aggregates, reports and forecasts."""
