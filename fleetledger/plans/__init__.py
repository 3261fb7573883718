"""Scheduled jobs that read tables from a `Store`, apply business rules and publish the results."""
