"""DataFrame-to-DataFrame operators: panel building, splits, tests, ranks, summaries."""
