"""Named business metrics over the marts, queried by time grain, dimension and filter."""
