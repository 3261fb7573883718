"""Approximate queries that use bounded-size, mergeable sketches to avoid a full shuffle."""
