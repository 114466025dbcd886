"""Visitor activity jobs: dashboards, sessions, funnels, carts and late-arriving events."""
