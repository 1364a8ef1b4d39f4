"""Reusable DataFrame operators: distance joins, broadcasts, ranks, checks, graph steps."""
