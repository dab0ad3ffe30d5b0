"""DataFrame transformations for the star schema, the two marts and the dashboard metrics."""
