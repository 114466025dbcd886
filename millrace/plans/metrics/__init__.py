"""Jobs for scraped metrics: rates, costs, SLOs, rollups and alerts."""
