"""DataFrame-to-DataFrame operators: copies, views, errors, ranking, checks, rendering."""
