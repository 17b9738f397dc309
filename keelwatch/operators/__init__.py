"""DataFrame operators that Spark lacks, or whose built-in versions don't handle skewed keys."""
