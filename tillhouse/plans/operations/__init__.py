"""Platform health: marts and reports over the validation, routing, ingestion and failure logs."""
