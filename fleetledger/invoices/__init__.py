"""DataFrame transformations for the invoice extract: validation, totals and status rules."""
