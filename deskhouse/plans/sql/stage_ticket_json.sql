-- Staged JSON records read back equal the fact rows.
{{ingest_ticket_exports}}
