-- The streamed fact equals the batch fact.
{{ingest_ticket_exports}}
