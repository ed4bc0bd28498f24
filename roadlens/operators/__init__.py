"""Domain-free DataFrame operators: top-k, rank bands, per-group leaders,
frequent-value filters, joins on composite keys, join-pair counting,
grouped counts and sums, and sketches."""
