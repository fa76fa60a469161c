-- The incrementally refreshed wide table equals the full wide table.
{{combined_requests}}
