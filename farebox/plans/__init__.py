"""Layer plans: the lazy feed build and period-scoped stored tables."""
