"""DataFrame operators: Bronze, cleaning, star schema, measures, data tests, clustering."""
