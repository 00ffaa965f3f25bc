"""DataFrame operators: cleaning, funnel aggregates, ranking, analyses and reports."""
