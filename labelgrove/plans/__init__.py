"""Scalable query patterns: size-checked broadcasts, skew joins, global ranking and lineage truncation."""
