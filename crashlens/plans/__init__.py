"""DataFrame patterns that tolerate heavily skewed keys."""
