"""Domain-agnostic distributed operators that keep partitions balanced under data skew."""
