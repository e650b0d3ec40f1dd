"""Reports by business area. Unlike the marts, they deduplicate redelivered events."""
