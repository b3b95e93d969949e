"""Write pipelines: the table store, the poll ledger, ingestion, archives and CSV exports."""
