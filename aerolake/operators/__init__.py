"""DataFrame operators: aggregates, joins, ordering, keyed tables and more."""
