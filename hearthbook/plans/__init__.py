"""Query patterns that preserve parallelism under heavy key skew."""
