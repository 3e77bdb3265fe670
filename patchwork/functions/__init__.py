"""Column expressions: JSON coercion, notifications, log-line fields and UTC time buckets,
plus the small Python helpers that run inside tasks."""
