"""Column-level building blocks: JSON members, strict dates and declared types."""
