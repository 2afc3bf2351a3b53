"""End-to-end workflows that combine operators and commit the results to tables."""
